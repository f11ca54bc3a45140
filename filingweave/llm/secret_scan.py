"""Secrets in texts: credentials that stand out alone, and parts that only matter together.

Strong candidates are reported wherever they stand: labelled values
(``password=...``), cloud access identifiers and long hexadecimal runs. Weak
candidates (unlabelled random-looking strings, short labelled values, account
names, service addresses) are everyday text on their own. They are reported only
where complementary parts of one credential co-occur: an identifier needs a
secret within the scope, a secret needs an identifier or an endpoint, and an
endpoint needs both. That link is an interval join on position buckets. A bucket
carries only its first and last part of each role, so crowded texts add no pairs.

Spans count code points, end exclusive. A null text has no secrets, as an empty
one. Rows are known by their key and their text: repeated rows all get the same
result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingweave.llm.joins import sized
from filingweave.sources.store import ensure_checkpoint_dir

IDENTIFIER, SECRET, ENDPOINT = 1, 2, 4
#: What must stand near a weak candidate of each role.
NEEDS = {IDENTIFIER: ((SECRET,),), SECRET: ((IDENTIFIER,), (ENDPOINT,)), ENDPOINT: ((IDENTIFIER, SECRET),)}


@dataclass(frozen=True)
class Kind:
    """A pattern, its part in a credential, and how long the match (or a group of it) must be."""

    name: str
    pattern: str
    role: int
    least: int = 0
    group: int = 0
    most: int | None = None


STRONG = (
    Kind("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", SECRET, 12, 2),
    Kind("access", r"AKIA[A-Z0-9]+", IDENTIFIER, 18),
    Kind("hex", r"[0-9a-f]{16,}", SECRET),
)
WEAK = (
    Kind("short_value", r"""(?i:\b(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", SECRET, 6, 2, 11),
    Kind("random", r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])", SECRET),
    Kind("account", r"""(?i:\b(?:client_?id|account|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{4,})""", IDENTIFIER),
    Kind("endpoint", r"""(?i:\b(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+)""", ENDPOINT),
)
KINDS = STRONG + WEAK
_SPAN = "struct<start:int,kind:int,end:int>"
#: Matches, or spans, that are summed up or cut out together.
RUN = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _matches(text: Column, kind: Kind) -> Column:
    """The spans of a kind: match lengths and the lengths between them, summed up from the left.

    Sums run within runs of :data:`RUN` matches and then over the runs, so that a text
    with very many matches takes time in proportion.
    """
    number = KINDS.index(kind)
    steps = F.zip_with(F.transform(F.split(text, kind.pattern, -1), F.length), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
                       lambda gap, m: F.struct(gap.alias("gap"), F.coalesce(F.length(m), F.lit(0)).alias("length"), m.alias("text")))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(seen: Column, m: Column) -> Column:
        start = seen["at"] + m["gap"]
        part = F.length(F.regexp_extract(m["text"], kind.pattern, kind.group)) if kind.group else m["length"]
        right = m["text"].isNotNull() & (part >= kind.least) & (part <= kind.most if kind.most else F.lit(True))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + m["length"]).alias("end"))
        return F.struct((start + m["length"]).alias("at"),
                        F.when(right, F.array_append(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    def moved(run: Column, by: Column) -> Column:
        return F.transform(run["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), s["kind"].alias("kind"), (s["end"] + by).alias("end")))

    runs = _bound(steps, lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(RUN)), lambda first: F.aggregate(F.slice(all_, first, RUN), zero, add)))
    spans = _bound(runs, lambda all_: F.flatten(F.transform(all_, lambda run, k: _bound(
        F.aggregate(F.slice(all_, F.lit(1), k), F.lit(0), lambda sum_, r: sum_ + r["at"]), lambda by: moved(run, by)))))
    return F.when(text.rlike(kind.pattern), spans).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _linked(parts: DataFrame, keys: list[str], scope: int) -> DataFrame:
    """``keys, linked``: the weak spans of each row that stand near what :data:`NEEDS` asks for."""
    role = F.element_at(F.array(*(F.lit(k.role) for k in KINDS)), F.col("kind") + 1)
    spans = parts.select(*keys, F.inline(F.concat("strong", "weak"))).withColumn("role", role).withColumn(
        "bucket", F.floor(F.col("start") / scope))
    crowd = spans.groupBy(*keys, "bucket", "role").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    near = crowd.select(*(F.col(k).alias(f"near_{k}") for k in keys), F.col("role").alias("other"), "first", "last",
                        F.explode(F.array(*(F.col("bucket") + d for d in (-1, 0, 1)))).alias("near_bucket"))
    weak = spans.where(F.col("kind") >= len(STRONG))
    within = F.least(F.abs(F.col("first") - F.col("start")), F.abs(F.col("last") - F.col("start"))) <= scope
    same = [F.col(k).eqNullSafe(F.col(f"near_{k}")) for k in keys]  # a document may have no key
    found = weak.join(near, [*same, F.col("bucket") == F.col("near_bucket")]).where(within & (F.col("other") != F.col("role"))).groupBy(
        *keys, "start", "kind", "end", "role").agg(F.bit_or("other").alias("others"))
    enough = F.lit(False)
    for own, choices in NEEDS.items():
        for needed in choices:
            enough = enough | ((F.col("role") == own) & (F.col("others").bitwiseAND(F.lit(sum(needed))) == sum(needed)))
    return found.where(enough).groupBy(*keys).agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", scope: int = 300) -> DataFrame:
    """``key, text_hash, strong, linked`` per document: arrays of ``(start, kind, end)``, kinds as in :data:`KINDS`.

    ``scope``: the most characters between the starts of parts that belong together.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    raw = F.coalesce(F.col(text), F.lit(""))
    keys = [key, "text_hash"]
    # The texts are read once; parts are linked from this short table.
    scanned = docs.select(F.col(key), F.xxhash64(raw).alias("text_hash"),
                          F.concat(*(_matches(raw, k) for k in STRONG)).alias("strong"),
                          F.concat(*(_matches(raw, k) for k in WEAK)).alias("weak")).checkpoint()
    linked = _linked(scanned.where(F.size("weak") > 0), keys, scope)
    joined = scanned.alias("s").join(
        linked.alias("l"), F.col(f"s.{key}").eqNullSafe(F.col(f"l.{key}")) & (F.col("s.text_hash") == F.col("l.text_hash")), "left")
    return joined.select(f"s.{key}", "s.text_hash", F.sort_array("strong").alias("strong"),
                         F.sort_array(F.coalesce("linked", F.array().cast(f"array<{_SPAN}>"))).alias("linked"))


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in order."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mark: str) -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(piece: Column, start: Column) -> Callable[[Column, Column], Column]:
        def add(seen: Column, s: Column) -> Column:
            before = F.substring(piece, seen["at"] - start + 1, s["start"] - seen["at"])
            return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.when(
                s["start"] >= seen["at"], F.concat(seen["parts"], F.array(before, F.lit(mark)))).otherwise(seen["parts"]).alias("parts"))
        return add

    def add_run(seen: Column, run: Column) -> Column:
        """A run of spans, cut out of the piece of text that they stand in."""
        length = F.greatest(F.element_at(run, -1)["start"] - seen["at"], F.lit(0))
        done = _bound(F.substring(text, seen["at"] + 1, length), lambda piece: F.aggregate(
            run, F.struct(seen["at"].alias("at"), F.array().cast("array<string>").alias("parts")), cut(piece, seen["at"])))
        return _bound(done, lambda d: F.struct(
            d["at"].alias("at"), F.array_append(seen["parts"], F.array_join(d["parts"], "")).alias("parts")))

    runs = _bound(F.sort_array(spans), lambda all_: F.transform(
        F.sequence(F.lit(1), F.size(all_), F.lit(RUN)), lambda first: F.slice(all_, first, RUN)))
    whole = F.aggregate(runs, zero, add_run, lambda seen: F.concat(
        F.array_join(seen["parts"], ""), F.substring(text, seen["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "<SECRET>") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all other columns stay."""
    found = find_secrets(docs, key, text).where(F.size("linked") > 0).select(
        F.col(key).alias("_key"), F.col("text_hash").alias("_hash"), "linked").distinct()
    whole = docs.select(F.struct("*").alias("_row"))
    raw = F.coalesce(F.col(f"_row.`{text}`"), F.lit(""))
    joined = whole.join(sized(found), F.col(f"_row.`{key}`").eqNullSafe(F.col("_key")) & (F.xxhash64(raw) == F.col("_hash")), "left")
    spans = F.concat(*(_matches(raw, k) for k in STRONG), F.coalesce("linked", F.array().cast(f"array<{_SPAN}>")))
    marked = joined.select("_row", spans.alias("_spans"))
    clean = masked(F.col(f"_row.`{text}`"), F.col("_spans"), mark)
    return marked.select(*(clean.alias(text) if c == text else F.col(f"_row.`{c}`") for c in docs.columns))
