"""Find credentials in texts and tell copied examples from live ones.

The scan finds key assignments, access keys and long hex strings, and further
strings that look random. Each found value is hashed, and the hashes are
counted over the corpus by distinct repository and owner: a value that many
owners hold is a widely copied example, one that a single owner holds is
likely to be live. A random-looking string without any key name is reported
only if it belongs to few owners.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import checkpointed, identified, text_slices

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
RANDOM = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}")
KEY_NAMES = ("passw", "secret", "token", "api")
#: Kinds in the order in which spans with the same start are listed; the last is found by ownership.
KINDS = ("assign", "access", "hex", "random")
FOUND = "doc_id {id}, repository string, owner string, spans array<struct<start:int,kind:int,end:int,value_hash:string,random:boolean>>"


def looks_random(value: str) -> bool:
    """Whether a value has the mixed characters of a generated credential, not of a placeholder."""
    counts = Counter(value).values()
    bits = -sum(c / len(value) * math.log2(c / len(value)) for c in counts)
    return len(value) >= 16 and bits >= 3.0 and any(c.isdigit() for c in value)


def find_candidates(text: str) -> list[tuple[int, int, int, str, bool]]:
    """(start, kind, end, hash of the value, looks random) of every candidate, in order."""
    found = []
    if (":" in text or "=" in text) and any(k in low for low in [text.lower()] for k in KEY_NAMES):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    if max(map(len, text.split()), default=0) >= 24:
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
        starts = sorted(s for s, _, _, _ in found)
        reach = [0, *accumulate((e for _, e in sorted((s, e) for s, _, e, _ in found)), max)]
        for m in RANDOM.finditer(text):
            free = reach[bisect_left(starts, m.end())] <= m.start()  # no other span that starts before its end reaches into it
            if free and not m[0].islower() and not m[0].isupper() and looks_random(m[0]):
                found.append((m.start(), 3, m.end(), m[0]))
    return [(s, k, e, hashlib.sha256(v.encode()).hexdigest()[:32], looks_random(v)) for s, k, e, v in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value_hash", pa.string()), ("random", pa.bool_())]))
    for part in text_slices(batches):
        found = [[dict(zip(("start", "kind", "end", "value_hash", "random"), x)) for x in find_candidates(t or "")] for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("repository"), part.column("owner"), pa.array(found, spans)], ["doc_id", "repository", "owner", "spans"]
        )


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source", owner_col: str = "source", copied_owners: int = 3
) -> DataFrame:
    """Spans of credentials in every text, with the verdict of their ownership.

    One row per input row, also for null (counted as empty) and clean texts.
    ``spans`` lists start, kind, end (code points, end exclusive) and whether
    the value is ``copied``: held by ``copied_owners`` distinct owners or
    repositories or more. Rows without an owner count as one unnamed owner.
    """
    named = identified(docs.withColumns({"__repository": F.col(repository_col).cast("string"), "__owner": F.col(owner_col).cast("string")}), id_col, text_col, "__repository", "__owner")
    named = named.withColumnsRenamed({"__repository": "repository", "__owner": "owner"})
    scanned = named.mapInArrow(_scan, FOUND.format(id=named.schema["doc_id"].dataType.simpleString()))
    found = checkpointed(scanned.withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", F.coalesce("repository", F.lit("")).alias("repository"), F.coalesce("owner", F.lit("")).alias("owner"), F.explode("spans").alias("span"))
    holders = each.select("span.value_hash", "repository", "owner").distinct()
    spread = holders.groupBy("value_hash").agg(F.greatest(F.count_distinct("repository"), F.count_distinct("owner")).alias("holders"))
    judged = (
        each.withColumn("value_hash", F.col("span.value_hash"))
        .join(spread, "value_hash")
        .withColumn("copied", F.col("holders") >= copied_owners)
        .filter(~((F.col("span.kind") == 3) & F.col("copied")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "copied", "span.random"))).alias("spans"))
    )
    return found.drop("spans").join(judged, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in all documents, counted by kind and by ownership.

    A document's source stands for both its repository and its owner.
    """
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    number = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda kind: number(lambda s: s["kind"] == kind)
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        number(lambda s: s["copied"]).alias("n_copied"),
        number(lambda s: ~s["copied"] & s["random"]).alias("n_live"),
    )
