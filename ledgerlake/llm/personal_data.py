"""Find personal data and the words that give it away.

Patterns find the protected values themselves. Corpus co-occurrence then
estimates how much a word of the same text reveals about a value: the pointwise mutual
information of word and value, as a share of the information content of the
value. A word at or over the disclosure threshold would let a reader recover
the value after it is masked, so it is replaced by a general label too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import checkpointed, identified

KINDS = ("email", "ip", "card", "phone", "term")
#: A part of an address can only begin where the run of its characters begins or the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_VALID = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
#: Whole runs of digits with single blanks or hyphens between them, 13 to 19 digits long.
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
TERM = r"(?<=\P{L})\p{L}{4,}+(?=\P{L})"
#: Matches that are placed together, so that the cost of long texts stays in proportion to their length.
RUN = 256


def located(text: Column, pattern: str) -> Column:
    """All matches with their start in code points: array of (start, value)."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    each = F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,value:string>>")
    start_of = lambda found: F.struct(F.lit(0).alias("at"), found.alias("found"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        return F.struct((start + F.length(x["value"])).alias("at"), F.array_append(state["found"], F.struct(start.alias("start"), x["value"].alias("value"))).alias("found"))

    def join(state: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda m: F.struct((m["start"] + state["at"]).alias("start"), m["value"].alias("value")))
        return F.struct((state["at"] + run["at"]).alias("at"), F.array_append(state["found"], moved).alias("found"))

    def placed(every: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(every), F.lit(RUN)), lambda k: F.aggregate(F.slice(every, k, F.lit(RUN)), start_of(none), step))
        return F.aggregate(runs, start_of(F.array().cast("array<array<struct<start:int,value:string>>>")), join, lambda s: F.flatten(s["found"]))

    return F.when(F.size(values) > 0, F.transform(F.array(each), placed)[0]).otherwise(none)


def passes_luhn(value: Column) -> Column:
    digits = F.reverse(F.regexp_replace(value, "[^0-9]", ""))

    def weigh(total: Column, k: Column) -> Column:
        digit = F.substring(digits, k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), weigh) % 10 == 0


def protected_values(text: Column) -> Column:
    """Personal data by kind, then start: array of (kind, start, end, value)."""
    n_digits = lambda v: F.length(F.regexp_replace(v, "[^0-9]", ""))
    tests = [
        (EMAIL, "@", lambda v: F.lit(True)),
        (IP, ".", lambda v: v.rlike(IP_VALID)),
        (CARD, "", passes_luhn),
        (PHONE, "+", lambda v: n_digits(v).between(9, 15)),
    ]

    def matches(kind: int, pattern: str, sign: str, valid: Callable[[Column], Column]) -> Column:
        every = F.filter(located(F.when(text.contains(sign), text).otherwise(""), pattern), lambda m: valid(m["value"]))
        end = lambda m: m["start"] + F.length(m["value"])
        return F.transform(every, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), end(m).alias("end"), m["value"].alias("value")))

    return F.concat(*[matches(kind, *test) for kind, test in enumerate(tests)])


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by the name of its kind; of overlapping spans the first is named."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    init = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        more = F.when(fresh, F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), labels[s["kind"]])).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.concat(state["out"], more).alias("out"))

    return F.aggregate(ordered, init, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", disclosure: float = 0.8, with_text: bool = True) -> DataFrame:
    """Spans of personal data and of the words that disclose it, and the text without either.

    Columns: doc_id, spans (array of kind, start, end; kinds index ``KINDS``,
    offsets in code points, end exclusive) and, ``with_text``, masked_text. A
    word discloses a value of the same text if their mutual information reaches
    the share ``disclosure`` of the value's information content; it is then
    marked wherever it stands in that text. Repeated texts count once. One row
    per input row; null counts as empty, a text without personal data keeps all
    its words, and a value that every text holds has no content to disclose.
    """
    texts = identified(docs, id_col, text_col).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("content", F.xxhash64("text"))
    padded = F.concat(F.lit(" "), F.col("text"), F.lit(" "))
    words = F.array_distinct(F.split(F.lower(F.array_join(F.regexp_extract_all(padded, F.lit(TERM), F.lit(0)), " ")), " "))

    values = texts.withColumn("values", protected_values(F.col("text")))
    hashed = F.transform("values", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(s["kind"], s["value"]).alias("value")))
    needed = F.col("text") if with_text else F.when(F.size("values") > 0, F.col("text"))
    found = checkpointed(values.select("doc_id", needed.alias("text"), "content", hashed.alias("values")).withColumn("row", F.monotonically_increasing_id()))
    n_texts = F.lit(float(found.agg(F.count_distinct("content")).first()[0]))
    holders = found.filter(F.size("values") > 0)

    # Values that stand in the same texts share their disclosing words, so each set of texts is judged once.
    mentions = holders.select("content", F.explode("values.value").alias("value")).distinct()
    of_value = mentions.groupBy("value").agg(F.count("*").alias("n_value"), F.bit_xor("content").alias("texts"))
    sets = mentions.join(of_value, "value").select("content", "texts", "n_value").distinct()
    one_each = texts.select("content", F.array_join(words, " ").alias("words")).dropDuplicates(["content"])
    of_term = one_each.select(F.explode(F.split("words", " ")).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))

    def discloses(n_both: Column) -> Column:
        shared = F.log2(n_both * n_texts / (F.col("n_value") * F.col("n_term")))
        return (shared > 0) & (shared >= disclosure * F.log2(n_texts / F.col("n_value")))

    held = holders.select("content", F.explode(words).alias("term")).distinct()
    pairs = held.join(of_term, "term").join(sets, "content").filter(discloses(F.least("n_value", "n_term")))
    together = pairs.withColumn("n_both", F.count("*").over(Window.partitionBy("texts", "n_value", "term")))
    telling = together.filter(discloses(F.col("n_both"))).select("content", "term").distinct()
    places = holders.select("row", "content", F.explode(located(padded, TERM)).alias("w"))
    places = places.select("row", "content", F.lower("w.value").alias("term"), (F.col("w.start") - 1).alias("start"), (F.col("w.start") - 1 + F.length("w.value")).alias("end"))
    term = F.struct(F.lit(KINDS.index("term")).alias("kind"), "start", "end")
    added = places.join(telling, ["content", "term"]).groupBy("row").agg(F.sort_array(F.collect_list(term)).alias("terms"))
    plain = F.transform("values", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    outside = F.filter("terms", lambda t: ~F.exists("values", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    out = found.join(added, "row", "left").withColumn("spans", F.when(F.col("terms").isNull(), plain).otherwise(F.concat(plain, outside)))
    return out.select("doc_id", "spans", *[masked(F.col("text"), F.col("spans")).alias("masked_text")] * with_text)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, digest of the matched spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"), with_text=False)
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[number(k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
