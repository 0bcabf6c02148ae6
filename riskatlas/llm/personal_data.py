"""Find personal data and the terms that give it away, and take both out of texts.

E-mail and IP addresses, card and phone numbers are found by their form.  A term
that keeps company with one of them reveals it even where the entity itself is
masked: its occurrences in the whole corpus are compared with those in texts that
hold the entity, and terms that point to one entity too surely are masked
wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskatlas.llm.frames import safe_names
from riskatlas.llm.text_spans import find_spans, sorted_spans
from riskatlas.sources.workspace import cut_lineage

KINDS = ["email", "ip", "card", "phone", "term"]
#: A search need only start where a run of signs does or where the last match ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP_ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
#: 16 to 19 digits with at most one space or hyphen between two, and no more on either side.
CARD = (r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])")
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

#: How much text on each side of an entity tells its surroundings from others.
REACH = 200
_TERM = r"[\p{L}\p{N}_'-]+"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled, completes a multiple of 10."""
    digits = F.split(F.reverse(_digits(value)), "")

    def weigh(digit: Column, place: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(place % 2 == 0, digit.cast("int")).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, weigh), F.lit(0), lambda total, x: total + x) % 10 == 0


def entity_spans(text: Column, around: int = 0) -> Column:
    """Spans of e-mail and IP addresses, card numbers and phone numbers, by kind and start."""
    return F.concat(
        find_spans(text, "email", EMAIL, around),
        F.filter(find_spans(text, "ip", IP_ADDRESS, around),
                 lambda s: s["value"].rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
        F.filter(find_spans(text, "card", CARD, around), lambda s: _passes_luhn(s["value"])),
        F.filter(find_spans(text, "phone", PHONE, around),
                 lambda s: F.length(_digits(s["value"])).between(8, 15)))


def _free_text() -> Column:
    """The text with blanks in place of its entities, so that all places stay."""
    return F.aggregate("entities", F.coalesce("given_text", F.lit("")), lambda text, s: F.overlay(
        text, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1, s["end"] - s["start"]))


def _terms(found: DataFrame, *names: str) -> DataFrame:
    """Every occurrence of a term outside the entities."""
    return (found.select(*names, F.explode(F.regexp_extract_all(_free_text(), F.lit(_TERM), F.lit(0)))
                         .alias("term")).withColumn("term", F.lower("term")))


def revealing_terms(found: DataFrame, surely: float, contexts: int) -> DataFrame:
    """Pairs (``term``, ``value``) whose term points to the entity with at least ``surely``.

    That share is the term's occurrences in texts that hold the entity among all
    its occurrences in the corpus.  The two must meet in at least ``contexts``
    different surroundings of the entity, so copies of one text prove nothing; a
    text counts for as many as it has occurrences of the term.
    """
    places = (found.select("row", F.explode("entities").alias("entity"))
              .select("row", "entity.value", F.xxhash64("entity.left", "entity.right").alias("context")))
    repeated = (places.groupBy("value").agg(F.count_distinct("context").alias("n"))
                .where(F.col("n") >= contexts).select("value"))
    held = cut_lineage(places.join(repeated, "value").groupBy("row", "value")
                       .agg(F.array_sort(F.collect_set("context")).alias("around"))
                       .select("row", "value", F.size("around").alias("places"),
                               F.xxhash64("around").alias("around")))
    # No entity can have more of a term than all texts with entities have together.
    words = (_terms(found, (F.size("entities") > 0).alias("near")).groupBy("term")
             .agg(F.count("*").alias("anywhere"), F.count_if("near").alias("near"))
             .where((F.col("near") >= contexts) & (F.col("near") >= surely * F.col("anywhere")))
             .select("term", "anywhere"))
    uses = (_terms(found.join(held.select("row").distinct(), "row", "left_semi"), "row")
            .groupBy("row", "term").agg(F.count("*").alias("n")).join(words, "term"))
    return (uses.join(held, "row").groupBy("term", "value", "anywhere", "around")
            .agg(F.sum("n").alias("n"), F.max(F.least("n", "places")).alias("contexts"))
            .groupBy("term", "value", "anywhere")
            .agg(F.sum("n").alias("together"), F.sum("contexts").alias("contexts"))
            .where((F.col("contexts") >= contexts) & (F.col("together") >= surely * F.col("anywhere")))
            .select("term", "value", F.log2(F.col("together") / F.col("anywhere")).alias("bits")))


def find_personal_data(docs: DataFrame, text: str = "text", surely: float = 0.5,
                       contexts: int = 3, keep_text: bool = False) -> DataFrame:
    """Add ``personal``, the spans of personal data and of terms that reveal it.

    Kinds: ``email``, ``ip``, ``card`` (16 to 19 digits that pass the Luhn
    test), ``phone`` (8 to 15 digits after a plus sign) and ``term``, every
    occurrence of a revealing term, also in texts without the entity.  Null and
    empty texts have none.  Repeated rows stay; a column named ``personal`` is
    replaced, and the text is left out unless ``keep_text``.
    """
    names = ["given_text" if c == text else name
             for c, name in zip(docs.columns, safe_names(docs))]
    safe = docs.toDF(*names)
    found = cut_lineage(
        safe.withColumn("entities", entity_spans(F.coalesce("given_text", F.lit("")), REACH))
        .withColumn("row", F.monotonically_increasing_id()))
    telling = cut_lineage(revealing_terms(found, surely, contexts).select("term").distinct())
    marked = cut_lineage(_terms(found, "row").join(telling, "term").groupBy("row")
                         .agg(F.collect_set("term").alias("terms")))
    terms = F.transform(
        find_spans(_free_text(), "term", _TERM,
                   wanted=lambda value: F.array_contains("terms", F.lower(value))),
        lambda s: s.withField("value", F.lower(s["value"])))
    every = F.when(F.col("terms").isNull(), F.col("entities")).otherwise(F.concat("entities", terms))
    kept = [(c, name) for c, name in zip(docs.columns, names)
            if c != "personal" and (c != text or keep_text)]
    return (found.join(marked, "row", "left")
            .select(*(F.col(name).alias(c) for c, name in kept),
                    sorted_spans(every, KINDS, start_first=False).alias("personal")))


def mask_personal_data(docs: DataFrame, text: str = "text", surely: float = 0.5,
                       contexts: int = 3) -> DataFrame:
    """Replace personal data by its kind (``[email]``) and take revealing terms out.

    Where spans overlap, the one that starts first is masked and the rest of
    the other goes with it.  Returns the columns of ``docs``.
    """
    found = find_personal_data(docs, text, surely, contexts, keep_text=True)
    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    body = F.col(text)

    def mask(done: Column, span: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        between = F.substring(body, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(
            done["text"], between, F.when(span["start"] >= done["at"], label).otherwise("")).alias("text"))

    masked = F.aggregate(sorted_spans(F.col("personal"), KINDS, start_first=True), nothing, mask)
    rest = F.substring(body, masked["at"] + 1, F.length(body))
    return found.withColumn(text, F.when(F.size("personal") > 0, F.concat(masked["text"], rest))
                            .otherwise(body)).select(*docs.columns)
