"""Find credentials in texts: known forms, and tokens that pass tests of randomness.

Tokens of no known form are tested as what they seem to encode (hex, base32 or
base64): chi-squared uniformity of the alphabet, runs of digits and letters (of
capitals and small letters where there are no digits), and serial correlation.
Ordinary words, names and paths fail.  The share of
tokens failed by chance is controlled per class of length, as short tokens give
the tests less to go by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskatlas.llm.frames import safe_names
from riskatlas.llm.text_spans import find_spans, sorted_spans
from riskatlas.sources.workspace import cut_lineage

KINDS = ["assign", "access", "hex", "random"]
ASSIGNMENT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
              r"""[A-Za-z0-9+/_.=-]+""")
_ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Share of random tokens that the tests may turn away wrongly among all they turn away.
FALSE_DISCOVERIES = 0.05
#: Steps per power of ten in which p-values are ranked.
_STEPS = 20


def _two_sided(z: Column) -> Column:
    """Chance of a standard normal value at least this far from 0 (logistic approximation)."""
    far = F.least(F.abs(z), F.lit(12.0))
    return F.lit(2.0) / (1 + F.exp(1.5976 * far + 0.07056 * far * far * far))


def judge_randomness(tokens: DataFrame) -> DataFrame:
    """Add ``p``, how well each ``value`` agrees with random signs of its encoding."""
    codes = F.transform(F.split("value", ""), F.ascii)
    own = F.aggregate(F.array_distinct(F.split("value", "")), F.lit(0.0), lambda total, sign: total
                      + F.pow(F.length("value") - F.length(F.replace("value", sign, F.lit(""))), 2))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda s, x: s + x)

    told = (tokens
            .withColumn("signs", F.when(F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"), 16.0)
                        .when(F.col("value").rlike("^[A-Z2-7]+=*$"), 32.0).otherwise(64.0))
            .withColumn("n", F.length("value").cast("double")).withColumn("squares", own)
            .withColumn("digits", F.length(F.regexp_replace("value", "[^0-9]", "")).cast("double"))
            .withColumn("capitals", F.length(F.regexp_replace("value", "[^A-Z]", "")).cast("double"))
            .withColumn("small", F.length(F.regexp_replace("value", "[^a-z]", "")).cast("double"))
            .withColumn("runs", F.length(F.when(
                F.col("digits") > 0, F.regexp_replace("value", "[0-9]+|[^0-9]+", "x"))
                .otherwise(F.regexp_replace("value", "[A-Z]+|[^A-Z]+", "x"))))
            .withColumn("codes", codes)
            .withColumn("mean", total(F.col("codes")) / F.col("n"))
            .withColumn("off", F.transform("codes", lambda c: c - F.col("mean")))
            .withColumn("spread", total(F.transform("off", lambda x: x * x)))
            .withColumn("serial", total(F.zip_with(
                F.slice("off", 1, F.size("off") - 1), F.slice("off", 2, F.size("off")),
                lambda a, b: a * b))))
    n, signs, digits = F.col("n"), F.col("signs"), F.col("digits")
    uniform = (signs / n * F.col("squares") - n - (signs - 1)) / F.sqrt(2 * (signs - 1) * (1 - 1 / n))
    share = F.when(signs == 32, 6.0).otherwise(10.0) / signs
    digit_share = (digits - n * share) / F.sqrt(n * share * (1 - share))
    capitals, small = F.col("capitals"), F.col("small")
    # Without digits, a token in both cases should have about as many letters of each.
    cases = F.when((digits == 0) & (capitals > 0) & (small > 0),
                   (capitals - small) / F.sqrt(capitals + small))
    parted = F.when(digits > 0, digits).otherwise(capitals)
    mixed = 2 * parted * (n - parted) / n
    runs = F.try_divide(F.col("runs") - mixed - 1, F.sqrt(mixed * (mixed - 1) / (n - 1)))
    serial = F.try_divide(F.col("serial"), F.col("spread")) * F.sqrt(n) + 1 / F.sqrt(n)
    # A test that is undefined for a token says nothing about it.
    tests = F.transform(F.array_compact(F.array(uniform, digit_share, cases, runs, serial)), _two_sided)
    return told.withColumn("p", F.least(F.lit(1.0), F.size(tests) * F.array_min(tests))).select(
        *tokens.columns, "p")


def _failed_from(tested: DataFrame, share: float) -> DataFrame:
    """Per class of length, the step from which on tokens count as not random.

    Benjamini-Hochberg over counts per step of -log10(p): a table of fixed size.
    """
    steps = tested.groupBy("length_class", "step").agg(F.count("*").alias("n"))
    down = Window.partitionBy("length_class").orderBy(F.desc("step"))
    every = Window.partitionBy("length_class")
    return (steps.withColumn("at_most", F.sum("n").over(down)).withColumn("all", F.sum("n").over(every))
            .where(F.pow(F.lit(10.0), -F.col("step") / _STEPS) <= share * F.col("at_most") / F.col("all"))
            .groupBy("length_class").agg(F.min("step").alias("failed_from")))


def find_secrets(docs: DataFrame, text: str = "text",
                 false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Replace the text of each row by ``secrets``, the spans of its credentials.

    Kinds: ``assign`` (a value of 6 or more signs given to a password, secret,
    token or key), ``access`` (cloud access key ids), ``hex`` (24 or more hex
    digits) and ``random`` (other tokens of 20 or more signs that look random
    and touch none of the others).  Null and empty texts
    have none.  Repeated rows stay; a column named ``secrets`` is replaced.
    """
    body = F.coalesce(F.col("given_text"), F.lit(""))
    names = safe_names(docs, *(c for c in docs.columns if c == text))
    safe = docs.toDF(*("given_text" if c == text else c for c in names))
    known = F.concat(
        F.filter(find_spans(body, "assign", ASSIGNMENT), lambda s: F.length(
            F.regexp_replace(s["value"], _ASSIGNED_VALUE, "")) >= 6),
        find_spans(body, "access", ACCESS_KEY), find_spans(body, "hex", LONG_HEX))
    tokens = find_spans(body, "random", LONG_TOKEN)
    found = cut_lineage(safe.withColumn("known", known).withColumn("tokens", tokens)
                        .drop("given_text").withColumn("row", F.monotonically_increasing_id()))
    free = F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"])
                                                  & (t["start"] < k["end"])))
    loose = found.select("row", F.explode(free).alias("span"))
    length = F.length("value")
    tested = cut_lineage(
        judge_randomness(loose.select("span.value").distinct())
        .withColumn("step", F.floor(-F.log10("p") * _STEPS))
        .withColumn("length_class", F.when(length < 32, 0).when(length < 48, 1)
                    .when(length < 96, 2).otherwise(3)))
    limits = _failed_from(tested, false_discoveries)
    random = (tested.join(F.broadcast(limits), "length_class", "left")
              .where("failed_from is null or step < failed_from").select("value"))
    added = (loose.withColumn("value", F.col("span.value")).join(random, "value")
             .groupBy("row").agg(F.collect_list("span").alias("random")))
    every = F.when(F.col("random").isNull(), F.col("known")).otherwise(F.concat("known", "random"))
    kept = [(c, name) for c, name in zip(docs.columns, names) if c not in (text, "secrets")]
    return (found.join(added, "row", "left")
            .select(*(F.col(name).alias(c) for c, name in kept),
                    sorted_spans(every, KINDS, start_first=True).alias("secrets")))
