"""Find credentials in texts with Spark's own functions: known formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary identifiers, are counted
from labelled samples: values that the known formats find, and the other words of the same texts.
A long token is reported when its mean log-likelihood ratio per character pair favours random.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.frames import BLOCK_ITEMS, once, running
from botsieve.sources.tables import read_table

#: Known formats: name, pattern, the group that must be long enough, and how long.
FORMATS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
#: Tokens that the models judge: long, with at least one digit among other characters.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}"
RANDOM = "random"
#: Documents from which the models are counted, about.
SAMPLE_DOCUMENTS = 5_000
#: Mean log-likelihood ratio per character pair from which a token counts as random.
LEAST_RATIO = 0.5
SYMBOLS = 128
SPAN = "array<struct<start: int, kind_order: int, kind: string, end: int>>"


def _spans(text: Column, pattern: str, group: int, least: int, order: int, kind: str) -> Column:
    """Code-point spans of the leftmost non-overlapping matches whose group is long enough.

    The text between matches and the matches themselves alternate, so running sums of their lengths give the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole))
    sizes = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value")), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("whole"), F.length(m["value"]).alias("value")))

    def placed(sizes: Column) -> Column:
        ends = running(F.transform(sizes, lambda m: m["gap"] + m["whole"]), lambda a, b: a + b)
        return F.transform(F.filter(F.arrays_zip(ends.alias("end"), sizes.alias("size")), lambda m: m["size"]["value"] >= least), lambda m: F.struct(
            (m["end"] - m["size"]["whole"]).alias("start"), F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    return F.when(text.rlike(pattern), once(sizes, placed)).otherwise(F.array().cast(SPAN))


def pair_ratios(docs: DataFrame) -> list[float]:
    """log P(next | character) as random string over the same as identifier, for each pair of ASCII characters.

    Counted from about SAMPLE_DOCUMENTS documents that a hash of doc_id picks. Every pair starts with one
    count in both models, so without samples all ratios are 0 and nothing is reported.
    """
    stride = max(1, docs.count() // SAMPLE_DOCUMENTS)
    text = F.coalesce("text", F.lit(""))
    rest = text
    for _, pattern, _, _ in FORMATS:
        rest = F.regexp_replace(rest, pattern, " ")
    secret = F.concat(*(F.regexp_extract_all(text, F.lit(p), F.lit(g)) for _, p, g, _ in FORMATS))
    plain = F.regexp_extract_all(rest, F.lit(r"[A-Za-z][A-Za-z0-9_-]{5,}"), F.lit(0))
    words = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0).select(F.explode(F.array(
        F.struct(F.lit(1).alias("label"), F.filter(secret, lambda w: F.length(w) >= 12).alias("words")),
        F.struct(F.lit(0).alias("label"), plain.alias("words")))).alias("s")).select("s.label", F.explode("s.words").alias("word"))
    pairs = words.select("label", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
    counts = [[1.0] * SYMBOLS**2 for _ in range(2)]
    for row in pairs.groupBy("label", "pair").count().collect():
        if row["pair"].isascii():
            counts[row["label"]][ord(row["pair"][0]) * SYMBOLS + ord(row["pair"][1])] += row["count"]
    totals = [[sum(c[k * SYMBOLS:(k + 1) * SYMBOLS]) for k in range(SYMBOLS)] for c in counts]
    return [math.log(counts[1][k] / totals[1][k // SYMBOLS] / counts[0][k] * totals[0][k // SYMBOLS]) for k in range(SYMBOLS**2)]


def cut_out(text: Column, parts: Column) -> Column:
    """The texts at some places (start, end) in order. Each is found from the start of its block, not of the whole text."""
    def block(parts: Column) -> Column:
        first = F.get(parts, F.lit(0))["start"]
        around = F.substring(text, first + 1, F.element_at(parts, -1)["end"] - first)
        return once(F.struct(around.alias("text"), first.alias("first")), lambda whole: F.transform(
            parts, lambda p: F.substring(whole["text"], p["start"] - whole["first"] + 1, p["end"] - p["start"])))

    begins = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_ITEMS))
    blocks = F.transform(begins, lambda b: once(F.slice(parts, b, F.lit(BLOCK_ITEMS)), block))
    return F.when(F.size(parts) > 0, F.flatten(blocks)).otherwise(F.array().cast("array<string>"))


def _ratio(token: Column, ratios: Column) -> Column:
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    total = F.aggregate(F.sequence(F.lit(0), F.size(codes) - 2), F.lit(0.0),
                        lambda s, i: s + F.get(ratios, F.get(codes, i) * SYMBOLS + F.get(codes, i + 1)))
    return total / (F.size(codes) - 1)


def _reached(spans: Column) -> Column:
    """For spans sorted by start: how far each and all before it reach."""
    return running(F.transform(spans, lambda s: s["end"]), F.greatest)


def _regions(spans: Column) -> Column:
    """Sorted spans with those that overlap or touch joined into one, as (start, is_token false, end)."""
    def joined(reached: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(spans) - 1), lambda k: (k == 0) | (F.get(spans, k)["start"] > F.get(reached, k - 1)))
        return once(firsts, lambda firsts: F.transform(firsts, lambda first, k: F.struct(
            F.get(spans, first)["start"].alias("start"), F.lit(False).alias("is_token"),
            F.get(reached, F.coalesce(F.get(firsts, k + 1), F.size(spans)) - 1).alias("end"))))

    return once(_reached(spans), joined)


def _not_covered(tokens: Column, spans: Column) -> Column:
    """The tokens that sorted spans do not cover completely, together or alone."""
    listed = F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), F.lit(True).alias("is_token"), t["end"].alias("end")))

    def left(items: Column) -> Column:
        # A token follows the region it begins in, and that is the last one so far.
        reached = running(F.transform(items, lambda i: F.when(i["is_token"], 0).otherwise(i["end"])), F.greatest)
        kept = F.filter(F.arrays_zip(items.alias("item"), reached.alias("reached")), lambda i: i["item"]["is_token"] & (i["reached"] < i["item"]["end"]))
        return F.transform(kept, lambda i: F.struct(i["item"]["start"].alias("start"), F.lit(len(FORMATS)).alias("kind_order"),
                                                    F.lit(RANDOM).alias("kind"), i["item"]["end"].alias("end")))

    return F.when(F.size(spans) > 0, once(F.array_sort(F.concat(_regions(spans), listed)), left)).otherwise(tokens)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add base_spans and spans to documents: where the known formats match, and the same with random strings.

    Positions are code points, the end is exclusive. Null and empty texts have no spans. A random
    string that known formats cover completely is not reported again. Spans are sorted by start, then kind.
    """
    ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in pair_ratios(docs))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumns({f"_{kind}": _spans(text, pattern, group, least, order, kind)
                              for order, (kind, pattern, group, least) in enumerate(FORMATS)}
                             | {"_tokens": _spans(text, TOKEN, 0, 20, len(FORMATS), RANDOM)})
    found = found.withColumn("base_spans", F.array_sort(F.concat(*(f"_{kind}" for kind, *_ in FORMATS))))
    tokens = _not_covered(F.col("_tokens"), F.col("base_spans"))
    judged = once(tokens, lambda tokens: F.transform(F.filter(
        F.arrays_zip(tokens.alias("token"), cut_out(text, tokens).alias("value")),
        lambda t: _ratio(t["value"], ratios) >= LEAST_RATIO), lambda t: t["token"]))
    found = found.withColumn("_added", F.when(F.size("_tokens") > 0, judged).otherwise(F.array().cast(SPAN)))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", "_added"))).drop(
        "_added", "_tokens", *(f"_{kind}" for kind, *_ in FORMATS))


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every span of `find_secrets` in text by a mark; overlapping spans become one."""
    def between(spans: Column, reached: Column) -> Column:
        """What no span covers: before each span that begins beyond all earlier ones, and after the last."""
        before = F.transform(spans, lambda s, k: F.struct(
            F.when(k == 0, 0).otherwise(F.get(reached, k - 1)).alias("start"), s["start"].alias("end")))
        after = F.struct(F.element_at(reached, -1).alias("start"), F.length("text").alias("end"))
        return F.array_append(F.filter(before, lambda gap: gap["start"] <= gap["end"]), after)

    spans = F.col("spans")
    left = once(once(_reached(spans), lambda reached: between(spans, reached)), lambda gaps: cut_out(F.col("text"), gaps))
    return found.withColumn("text", F.when(F.size(spans) > 0, F.array_join(left, mark)).otherwise(F.col("text")))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *(number(kind) for kind, *_ in FORMATS),
                        F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))
