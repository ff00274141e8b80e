"""Find secrets in texts: known patterns, plus strings that nothing around them explains.

Three patterns are always reported: assignments to password-like names, access key ids and long
hexadecimal runs. Beyond them, long strings of letters and digits near a sensitive word are judged by
novelty: the bytes that zstandard needs for the string when primed with the surrounding text and with a
dictionary of identifiers common in the corpus. Names, paths and repeated codes cost few bytes; a string
that stays near its full length is reported as ``novel``, unless it is repeated in harmless places. In
NAME=value the value is judged, and the name counts among its surroundings.

Spans are in characters, end exclusive, in order of start, then of kind (assign, access, hex, novel).
Null texts count as empty. Repeated rows are reported alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.scratch import stored, table
from starmart.llm.text_batches import text_slices

KINDS = ("assign", "access", "hex", "novel")
# over lower-cased bytes
ASSIGN = re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)")
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"[0-9a-f]{24,}")
LONG = re.compile(rb"[A-Za-z0-9+/_.-]{16,}=*")
FOLLOWS = re.compile(rb"[A-Za-z0-9+/_.-]")
# a name such as CLIENT_KEY_V2: words, each with digits only at its end
NAME = re.compile(rb"[+/_.-]*(?:(?:[A-Za-z]+[0-9]*|[0-9]+)(?:[+/_.-]+|$))+")
SENSITIVE = re.compile(rb"auth|bearer|cookie|credential|key|passw|private|pwd|secret|session|signature|token")
BEFORE, AROUND = 48, 256
IDENTIFIERS = 2000
NOVELTY = 0.9
SHARED = 6
# the fast strategy with a target length leaves out entropy coding of literals
RAW_LITERALS = dict(strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=SHARED, window_log=18, hash_log=17,
                    write_content_size=False, write_dict_id=False)
ENDS = b"+/_.=-"  # not counted when strings are compared, as a sentence may end after one
SPAN = "array<struct<kind:int,start:int,stop:int>>"


def pattern_spans(text: bytes) -> list[tuple[int, int, int]]:
    """Kind, start and end in bytes of the known patterns."""
    found = [(0, m.start(), m.end()) for m in ASSIGN.finditer(text.lower()) if m.end() - m.start(1) >= 6]
    found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(2, m.start(), m.end()) for m in HEX.finditer(text)]


def _mixed(value: bytes) -> bool:
    return any(48 <= c < 58 for c in value) and any(c >= 65 for c in value)


def _characters(text: bytes, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The same spans counted in characters."""
    if not spans or text.isascii():
        return spans
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(k, int(before[a]), int(before[b])) for k, a, b in spans]


def scan_text(text: str | None) -> tuple[list[dict], list[dict], list[bytes]]:
    """Pattern spans, strings to judge by novelty, and identifiers from harmless places."""
    data = (text or "").encode("utf-8", "surrogatepass")
    known = pattern_spans(data)
    taken = sorted((a, b) for _, a, b in known)
    judged, plain, at, name_at, name_end = [], [], 0, 0, -1
    for m in LONG.finditer(data):
        a, b = m.span()
        since = max(0, min(a - BEFORE, name_at) if name_end == a else a - BEFORE)
        named = data[b - 1:b] == b"=" and FOLLOWS.match(data, b) is not None
        if named:  # else a '=' at the end is padding
            name_at, name_end = a, b
            b = a + len(m.group().rstrip(b"="))
        value = data[a:b]
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at < len(taken) and taken[at][0] < b or not _mixed(value):
            continue
        if SENSITIVE.search(data[since:a].lower()) and not (named and NAME.fullmatch(value)):
            judged.append((3, a, b))
        else:
            plain.append(value.strip(ENDS))
    name = lambda spans: [dict(zip(("kind", "start", "stop"), s)) for s in _characters(data, spans)]
    return name(known), [s | {"value": data[a:b], "around": data[max(0, a - AROUND):a] + b"\n" + data[b:b + AROUND]}
                         for s, (_, a, b) in zip(name(judged), judged)], plain


def novelty(value: bytes, around: bytes, identifiers: bytes) -> float:
    """Compressed bytes that ``value`` adds, as a part of its length.

    Only repeats of ``SHARED`` bytes or more make it smaller: characters outside them are kept whole, as else long
    random strings of few different characters would look explained.
    """
    primed = zstandard.ZstdCompressionDict(identifiers + b"\n" + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(
        dict_data=primed, compression_params=zstandard.ZstdCompressionParameters(**RAW_LITERALS))
    return (len(packer.compress(value)) - len(packer.compress(b""))) / len(value)


def unexplained(value: bytes, around: bytes, identifiers: bytes) -> bool:
    """Whether ``value`` is novel, or a long part between dots is: tokens often share all parts but the signature."""
    parts = [p for p in value.split(b".") if len(p) >= 16 and _mixed(p)]
    return any(novelty(p, around, identifiers) >= NOVELTY for p in dict.fromkeys([value, *parts]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans`` (``kind`` as an index into ``KINDS``, ``start``, ``stop``)."""
    judged = "array<struct<kind:int,start:int,stop:int,value:binary,around:binary>>"
    schema = docs.sparkSession.createDataFrame(
        [], f"doc_id long, known {SPAN}, judged {judged}, plain array<binary>").schema
    kinds = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    strings = pa.struct([*kinds, ("value", pa.binary()), ("around", pa.binary())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            known, judged, plain = zip(*map(scan_text, batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(known, pa.list_(kinds)), pa.array(judged, pa.list_(strings)),
                 pa.array(plain, pa.list_(pa.binary()))], names=["doc_id", "known", "judged", "plain"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    scanned = stored(rows.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()), "secrets")
    repeated = stored(scanned.select(F.explode("plain").alias("word")).groupBy("word").count().where("count > 1"),
                      "identifiers")
    common = repeated.where(F.length("word") <= 64).orderBy(F.desc("count"), "word").limit(IDENTIFIERS).collect()
    identifiers = b" ".join(bytes(r["word"]) for r in reversed(common))

    @F.udf("array<struct<kind:int,start:int,stop:int,word:binary>>")
    def novel(strings):
        return [(s["kind"], s["start"], s["stop"], bytes(s["value"]).strip(ENDS)) for s in strings
                if unexplained(bytes(s["value"]), bytes(s["around"]), identifiers)]

    few = scanned.where(F.size("judged") > 0)
    # the dictionary holds the most common identifiers only, this join all of them
    fresh = few.select("row", F.explode(novel("judged")).alias("s")).select("row", "s.*").join(
        repeated.select("word"), "word", "left_anti").groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "stop")).alias("fresh"))
    few = few.select("row", "doc_id", "known").join(fresh, "row", "left").select(
        "doc_id", F.concat("known", F.coalesce("fresh", F.array().cast(SPAN))).alias("spans"))
    rest = scanned.where(F.size("judged") == 0).select("doc_id", F.col("known").alias("spans"))
    order = lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["kind"] - b["kind"])
    return rest.unionByName(few).select("doc_id", F.array_sort("spans", order).alias("spans"))


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, a digest and the places of all secrets in every document."""
    found = find_secrets(table(spark, source_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(told(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), told("spans").alias("spans"))
