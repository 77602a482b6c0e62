"""Secrets in text: known patterns, and strings too random to be language.

Known kinds are found by pattern. Beyond them, every long unbroken string is
tested for randomness over the alphabet that its characters suggest:

- chi-squared uniformity: text repeats its common letters, so its statistic grows
  with the length; the p-value is that of a text giving one as low as observed;
- runs above and below the middle of the alphabet, and correlation between
  neighbours: a string that fails either is no random one.

The longer a string, the stronger its evidence, and the more strings of a length
there are, the more pass by chance. So the share of false finds is controlled
within each band of lengths over the whole corpus, from counts of p-values.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.tables import broadcast_if_small, read_texts, row_key, staged, whole_text

# Kind, pattern, the group that must be long enough, and its least length.
KNOWN_KINDS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# What must be somewhere in a text for a match of the kind; quick to look for.
_HINTS = {"assign": r"(?i)passw|secret|token|api_?key", "access": "AKIA", "hex": r"[0-9a-f]{24}"}

# Matches whose places are added up one by one.
RUN_MATCHES = 500

RANDOM = "random"
LEAST_RANDOM = 20
_LONG_STRING = rf"[A-Za-z0-9+/_-]{{{LEAST_RANDOM},}}"
FALSE_SHARE = 0.01
LEAST_CHANCE = 0.001

# Name, what all characters must be, and the alphabet in its usual order.
_DIGITS, _SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ENCODINGS = [
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", _SMALL + "234567"),
    ("base62", "^[A-Za-z0-9]+$", _SMALL.upper() + _SMALL + _DIGITS),
    ("base64", "", _SMALL.upper() + _SMALL + _DIGITS + "+/-_"),
]
# The chance that two letters of ordinary text are the same.
_TEXT_REPEATS = 0.066
_BAND = 8
_STEPS = 10  # p-values are counted in tenths of a power of ten


def match_spans(text: Column, pattern: str, group: int, least: int, kind: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, kind) in code
    points, without those whose ``group`` is shorter than ``least``."""
    # The text between matches and the matches themselves, in turn, give the offsets.
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    part = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    steps = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), part.alias("part"))
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    first = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(done: Column, at: Column) -> Column:
        start = done["at"] + at["gap"]
        end = start + F.coalesce(at["whole"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        found = F.when(at["part"] >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    # Each step copies the spans before it. So they are found in runs of a bounded
    # number of matches, counted from the start of the run, and moved into place.
    def in_runs(steps: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(steps), F.lit(RUN_MATCHES))
        runs = F.transform(starts, lambda i: F.aggregate(F.slice(steps, i, F.lit(RUN_MATCHES)), first, step))
        return F.aggregate(runs, first, _after, lambda done: done["found"])

    # As the one element of an array, the steps are computed once and not for each run.
    return F.element_at(F.transform(F.array(steps), in_runs), 1)


def _after(done: Column, run: Column) -> Column:
    """Two neighbouring runs of matches as one."""
    moved = F.transform(
        run["found"],
        lambda s: F.struct((s["start"] + done["at"]).alias("start"), (s["end"] + done["at"]).alias("end"), s["kind"].alias("kind")),
    )
    return F.struct((done["at"] + run["at"]).alias("at"), F.concat(done["found"], moved).alias("found"))


def _upper_tail(z: Column) -> Column:
    """The chance of a standard normal value above ``z``, to about 1e-7
    (Abramowitz and Stegun 26.2.17)."""
    size = F.abs(z)
    t = 1 / (1 + 0.2316419 * size)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-size * size / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(strings: DataFrame, column: str = "string") -> DataFrame:
    """Add to each string its ``encoding`` and three p-values: ``p_text``, of
    ordinary text being so uniform; ``p_runs`` and ``p_serial``, of a random
    string having so odd a number of runs or such correlated neighbours."""
    string = F.col(column)
    encoding = F.lit(len(ENCODINGS) - 1)
    for at in range(len(ENCODINGS) - 2, -1, -1):
        encoding = F.when(string.rlike(ENCODINGS[at][1]), at).otherwise(encoding)
    df = strings.withColumn("_at", encoding)
    alphabet = F.element_at(F.array(*[F.lit(a) for _, _, a in ENCODINGS]), F.col("_at") + 1)
    folded = F.when(F.col("_at") < 2, F.lower(string)).otherwise(string)
    df = df.select(
        *strings.columns,
        F.element_at(F.array(*[F.lit(name) for name, _, _ in ENCODINGS]), F.col("_at") + 1).alias("encoding"),
        folded.alias("_s"),
        alphabet.alias("_alphabet"),
    )
    df = df.withColumn("_chars", F.split("_s", "")).withColumn("_n", F.length("_s").cast("double"))
    df = df.withColumn("_k", F.least(F.length("_alphabet"), F.lit(64)).cast("double"))
    counts = F.transform(F.array_distinct("_chars"), lambda c: F.length("_s") - F.length(F.replace(F.col("_s"), c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * c)
    df = df.withColumn("_chi", F.col("_k") / F.col("_n") * squares - F.col("_n"))
    places = F.transform("_chars", lambda c: F.position(c, F.col("_alphabet")).cast("double") - (F.col("_k") + 1) / 2)
    df = df.withColumn("_x", places)

    # Text gives a non-central statistic, which grows with the length.
    excess = F.col("_n") * F.greatest(F.col("_k") * _TEXT_REPEATS - 1, F.lit(0.6))
    mean, spread = F.col("_k") - 1 + excess, F.sqrt(2 * (F.col("_k") - 1 + 2 * excess))
    p_text = _upper_tail((mean - F.col("_chi")) / spread)

    pairs = F.arrays_zip(F.slice("_x", F.lit(1), F.size("_x") - 1).alias("a"), F.slice("_x", F.lit(2), F.size("_x")).alias("b"))
    above = F.size(F.filter("_x", lambda v: v > 0)).cast("double")
    changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))).cast("double")
    odds = 2 * above * (F.col("_n") - above)
    runs_mean = odds / F.col("_n")
    runs_spread = F.sqrt(odds * (odds - F.col("_n")) / (F.col("_n") * F.col("_n") * (F.col("_n") - 1)))
    p_runs = F.coalesce(2 * _upper_tail(F.try_divide(F.abs(changes - runs_mean), runs_spread)), F.lit(0.0))

    squared = F.aggregate("_x", F.lit(0.0), lambda total, v: total + v * v)
    products = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
    p_serial = F.coalesce(2 * _upper_tail(F.abs(F.try_divide(products, squared)) * F.sqrt("_n")), F.lit(0.0))
    return df.select(*strings.columns, "encoding", p_text.alias("p_text"), p_runs.alias("p_runs"), p_serial.alias("p_serial"))


def random_strings(strings: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """The rows of ``strings``, which has a column ``string``, that are random.

    Among the strings of each band of lengths, those with the lowest p-values are
    taken as long as at most ``false_share`` of them are expected to be text
    (Benjamini and Hochberg). A string counts once, however often it was copied.
    P-values are rounded up to a tenth of a power of ten, so that counting them is
    enough.
    """
    band = F.floor(F.length("string") / _BAND)
    level = F.least(F.floor(-F.log10(F.greatest("p_text", F.lit(1e-30))) * _STEPS), F.lit(30 * _STEPS))
    tested = staged(randomness(strings.select("string").distinct()).select("*", band.alias("band"), level.alias("level")), "secrets")
    fails = F.least("p_runs", "p_serial") < LEAST_CHANCE
    counts = tested.groupBy("band", "level").agg(F.count("*").alias("n"), F.count_if(~fails).alias("passed"))
    lower = Window.partitionBy("band").orderBy(F.desc("level"))
    expected = F.pow(F.lit(10.0), -F.col("level") / _STEPS) * F.sum("n").over(Window.partitionBy("band"))
    share = F.try_divide(expected, F.sum("passed").over(lower))
    accepted = counts.withColumn("share", share).where(F.col("share") <= false_share)
    # At most one row per band, and strings come in few lengths.
    least = accepted.groupBy("band").agg(F.min("level").alias("least"))
    # Strings can be very long; their digests are short enough to send around.
    digest = F.sha2(F.col("string").cast("binary"), 256).alias("digest")
    random = tested.where(~fails).join(least, "band").where("level >= least").select(digest)
    return strings.select("*", digest).join(broadcast_if_small(random), "digest", "left_semi").select(*strings.columns)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` (id_col, spans): an array of (start, end, kind), by start
    and then by kind as KNOWN_KINDS lists them, random strings last. Offsets are
    code points, the end exclusive. A random string within a span of a known kind
    is not given again. NULL and empty texts have no spans. Repeated rows each count."""
    text = F.col("text")
    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def spans(kind: str, pattern: str, group: int, least: int, hint: str) -> Column:
        return F.when(text.rlike(hint), match_spans(text, pattern, group, least, kind)).otherwise(none)

    known = F.concat(*[spans(kind, pattern, group, least, _HINTS[kind]) for kind, pattern, group, least in KNOWN_KINDS])
    long = spans(RANDOM, _LONG_STRING, 0, LEAST_RANDOM, _LONG_STRING)
    strings = F.arrays_zip(long.alias("span"), F.regexp_extract_all(text, F.lit(_LONG_STRING), F.lit(0)).alias("string"))
    found = docs.select(row_key(id_col, text_col).alias("id"), whole_text(text_col).alias("text"))
    found = staged(found.select("id", known.alias("known"), strings.alias("strings")), "secrets")

    # Of a text's spans by start, a string is inside one if any so far reaches its end.
    named = F.transform("known", lambda k: F.struct(k.alias("span"), F.lit(None).cast("string").alias("string")))
    each = found.where(F.size("strings") > 0).select("id", F.inline(F.concat(named, "strings")))
    so_far = Window.partitionBy("id").orderBy("span.start", F.col("string").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    each = each.withColumn("reached", F.max(F.when(F.col("string").isNull(), F.col("span.end"))).over(so_far))
    outside = each.where("string is not null and coalesce(reached, 0) < span.end")
    new = random_strings(outside.select("id", "span", "string"))
    new = new.groupBy("id").agg(F.collect_set("span").alias("random"))

    names = F.array(*[F.lit(kind) for kind, *_ in KNOWN_KINDS], F.lit(RANDOM))
    ordered = F.array_sort(
        F.transform(
            F.concat("known", F.coalesce("random", none)),
            lambda s: F.struct(s["start"].alias("start"), F.array_position(names, s["kind"]).alias("rank"), s.alias("span")),
        )
    )
    spans_only = F.transform(ordered, lambda s: s["span"])
    return found.join(new, "id", "left").select(F.col("id.id").alias(id_col), spans_only.alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row of ``documents``: how many secrets of each known kind it holds, a
    digest of their spans, and all spans."""
    found = find_secrets(read_texts(spark, sf_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != RANDOM)

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in KNOWN_KINDS],
        F.sha2(_listed(known).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
