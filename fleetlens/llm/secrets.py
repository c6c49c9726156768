"""Find secrets with DataFrame functions only: known shapes, and strings that look random.

Known shapes are assignments to secret-sounding names, access key ids and long
hexadecimal strings.  Beyond them, a long run of key characters is reported if
two first-order character Markov models, one of random strings and one of
ordinary identifiers, say that it is more likely random.  The models are trained
on the corpus itself: strings of the known shapes are the random samples, words
are the ordinary ones.

Offsets count code points; ends are exclusive.  A null or empty text has no
secrets.  Repeated rows are treated alike.  Existing columns with the name of a
result column are replaced.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import stored

NAMES = "(?i:password|passwd|secret|token|api_?key)"
#: kind -> pattern, group whose length counts, least length of that group.
SHAPES = {
    "assign": (NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 16),
    "hex": (r"([0-9a-f]{32,})", 1, 32),
}
#: Runs that the models judge.  From ``SURE`` characters on, a letter and a digit make a key likely to begin with.
SHORTEST, SURE = 16, 20
CANDIDATE = rf"((?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{{{SHORTEST},}})"
KINDS = (*SHAPES, "random")
SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches whose group is long enough, with their places.

    A match's place is the length of the matches before it and of the texts between them.
    """
    p = F.lit(pattern)
    whole, value = F.regexp_extract_all(text, p, F.lit(0)), F.regexp_extract_all(text, p, F.lit(group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    nothing = F.array().cast(SPANS)

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["whole"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    zipped = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    placed = F.aggregate(zipped, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(nothing)


def known_shapes(df: DataFrame, text: str = "text") -> DataFrame:
    """Add one column of spans for each known shape."""
    return df.withColumns({kind: spans(F.coalesce(F.col(text), F.lit("")), kind, *shape) for kind, shape in SHAPES.items()})


def transitions(strings: DataFrame) -> dict[tuple[int, int], int]:
    """How often each ASCII character follows another in a column ``value``; at most 128 x 128 rows."""
    pairs = strings.where("length(value) > 1").select(F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, F.lit(2)))).alias("pair"))
    counted = pairs.groupBy(F.ascii(F.substring("pair", 1, 1)).alias("a"), F.ascii(F.substring("pair", 2, 1)).alias("b")).count()
    return {(r.a, r.b): r["count"] for r in counted.where("a between 1 and 127 and b between 1 and 127").collect()}


def log_ratios(random: dict, ordinary: dict, alphabet: int = 69, weight: int = 20) -> list[float]:
    """log P(b | a, random) - log P(b | a, ordinary) at index 128 a + b.

    A transition's share is drawn towards the share of ``b`` alone, as if that
    had been seen ``weight`` times, so rare characters keep their say.
    """
    models = []
    for counts in (random, ordinary):
        after, total = defaultdict(int), defaultdict(int)
        for (a, b), n in counts.items():
            total[a] += n
            after[b] += n
        seen = sum(after.values())
        models.append(lambda a, b, counts=counts, after=after, total=total, seen=seen: (
            counts.get((a, b), 0) + weight * (after[b] + 1) / (seen + alphabet)) / (total[a] + weight))
    return [round(math.log(models[0](a, b) / models[1](a, b)), 3) for a in range(128) for b in range(128)]


def train(df: DataFrame, text: str = "text", sample: int = 5000) -> list[float]:
    """Fit both models on about ``sample`` different texts with a known secret and as many others.

    Texts are chosen by their hash in the tasks that read them, so no task gathers
    more than a share of the sample, and copies of a text count once.
    """
    any_shape = "|".join(f"(?:{pattern})" for pattern, _, _ in SHAPES.values())
    rows = df.select(F.col(text).alias("text")).where("text is not null").withColumns({
        "secret": F.col("text").rlike(any_shape), "hash": F.xxhash64("text")})
    different = {r.secret: r.n for r in rows.groupBy("secret").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    # Hashes are spread evenly, so a share of their range holds that share of the texts.
    below = [int(2**40 * min(1.0, sample / max(1, different.get(kind, 0)))) for kind in (False, True)]
    drawn = F.pmod("hash", F.lit(2**40)) < F.when(F.col("secret"), below[True]).otherwise(below[False])
    chosen = stored(rows.where(drawn).groupBy("hash", "secret").agg(F.min("text").alias("text")), "model-texts")
    found = known_shapes(chosen.where("secret")).select(F.explode(F.concat(*SHAPES)).alias("span"))
    words = chosen.where("not secret").select(F.explode(F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9+/_=-]+)"), F.lit(1))).alias("value"))
    return log_ratios(transitions(found.select("span.value")), transitions(words))


def find(df: DataFrame, model: list[float], text: str = "text", least: float = 1.0) -> DataFrame:
    """Add a column of spans per kind; ``random`` holds what only the models find.

    ``least`` is the log-likelihood ratio that a string needs per transition; short
    strings and those without a digit need half as much again.
    """
    table = F.split(F.lit(",".join(map(str, model))), ",").cast("array<double>")

    def ratio(value: Column) -> Column:
        def step(total: Column, i: Column) -> Column:
            a, b = (F.ascii(F.substring(value, i + k, F.lit(1))) for k in (0, 1))
            return total + F.get(table, 128 * a + b)
        return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), step) / (F.length(value) - 1)

    shaped = known_shapes(df, text).withColumn("random", spans(F.coalesce(F.col(text), F.lit("")), "random", CANDIDATE, 1, SHORTEST))
    known = F.concat(*SHAPES)

    def needed(value: Column) -> Column:
        return F.when((F.length(value) >= SURE) & value.rlike("[0-9]"), least).otherwise(1.5 * least)

    return shaped.withColumn("random", F.filter("random", lambda r: ~F.exists(
        known, lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])) & (ratio(r["value"]) >= needed(r["value"]))))


def listed(found: Column) -> Column:
    """Spans as kind:start:end by start, then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.array_sort(found), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Per document: known secrets by kind, a digest of them, and all spans as text."""
    rows = documents.select("doc_id", "text")
    known = F.concat(*SHAPES)
    return find(rows, train(rows)).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in SHAPES),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.concat(*KINDS)).alias("spans"))
