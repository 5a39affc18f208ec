"""Find benchmark passages in a corpus with a prefix-filtered set join.

Each benchmark item is split into windows, and each window is a set of word shingles. To contain a
fraction t of a set of n shingles, a document must contain at least one of any n - ceil(t * n) + 1
of them. Exact containment has t = 1, so the prefix is a single shingle, and the rarest one in the
corpus is the cheapest join key. Its offset in the window gives a candidate start position, which is
bounds-checked against the document length and then verified by comparing the words.

Only SQL functions are used, and texts are never shuffled: the corpus is scanned once to count
shingles and once to probe. A benchmark too large to broadcast is split into broadcastable blocks.
"""

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from platewatch.llm.documents import doc_key, filter_by_keys
from platewatch.llm.expressions import (
    ascii_lower,
    covered_length,
    find_all,
    positions,
    text_or_empty,
)
from platewatch.session import Setting
from platewatch.sources.scratch import materialize

# Number of benchmark windows per broadcast block, at about 200 bytes each.
BLOCK_WINDOWS = Setting("spark.platewatch.llm.blockWindows", 1_000_000)

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because the JVM matches those with one table lookup, but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"
_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Report each document's overlap with the items (`item_id`, `text`) of a benchmark.

    Words are compared after ASCII lower-casing. A window is `window` consecutive words of an item,
    or the whole item if it is shorter. The result has `doc_id`, `n_words`, `n_hit` (words covered
    by a matched window), `spans` (each match's `start` and `end`, in words), `item_ids` (sorted)
    and `contaminated` (`n_hit` is positive and at least `min_percent` of `n_words`).

    A null or wordless document or item has zero words. Items with a null ID still match but are
    omitted from `item_ids`. Duplicate items count once. Every document row is evaluated on its own
    text, including duplicates and rows with a null ID. Other columns are ignored, and an empty
    benchmark matches nothing.
    """
    hits = _find_matches(docs, benchmark, window).drop("n_words")
    word_counts = docs.select(
        doc_key().alias("doc_key"),
        regexp_count(text_or_empty(), lit(_WORD)).cast("long").alias("n_words"),
    )
    report = word_counts.join(hits, "doc_key", "left").select(
        "doc_key.doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return report.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags, preserving all columns."""
    flagged = _find_matches(docs, benchmark, window).filter(
        _is_contaminated(min_percent)
    )
    return filter_by_keys(docs, flagged, "left_anti")


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _find_matches(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Materialize one row per distinct document that contains a benchmark window."""
    windows = materialize(_benchmark_windows(benchmark, window), "windows")
    counts_by_width = dict(windows.groupBy("width").count().collect())
    num_blocks = max(
        1, ceil(sum(counts_by_width.values()) / BLOCK_WINDOWS.get(docs.sparkSession))
    )
    shingles = _document_shingles(docs, sorted(counts_by_width) or [_SHINGLE_WORDS])
    block_matches = [
        _verify_window_matches(
            shingles,
            windows.filter(pmod(xxhash64("passage", "item_id"), num_blocks) == n),
        )
        for n in range(num_blocks)
    ]
    if num_blocks > 1:
        all_matches = reduce(
            DataFrame.union,
            (materialize(block, "occurrences") for block in block_matches),
        )
        agg_exprs = (
            array_distinct(flatten(collect_list(c))).alias(c) for c in ("spans", "ids")
        )
        block_matches = [all_matches.groupBy("doc_key", "n_words").agg(*agg_exprs)]
    hits = block_matches[0].select(
        "doc_key",
        "n_words",
        sort_array("spans").alias("spans"),
        sort_array("ids").alias("item_ids"),
    )
    return materialize(hits.withColumn("n_hit", covered_length(col("spans"))), "hits")


def _with_words(df: DataFrame, key: Column | str) -> DataFrame:
    """Select `key` and the tokenized `words`.

    Emitting the array from a generator stops Spark from recomputing it in downstream filters.
    """
    words = find_all(ascii_lower(text_or_empty()), _WORD)
    keyed = df.select(key, "text")
    return keyed.select(keyed.columns[0], explode(array(words)).alias("words"))


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash the `width` words beginning at `start`, or return null if too few words remain."""
    words = (get("words", start + offset) for offset in range(width))
    return when(start + width <= size("words"), xxhash64(*words))


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows: `passage`, `length` in words and shingle `width`."""
    length = least(size("words"), lit(window))
    return (
        _with_words(benchmark, "item_id")
        .filter(size("words") > 0)
        .select("*", explode(positions(size("words") - length + 1)).alias("start"))
        .select(
            "item_id",
            array_join(F.slice("words", col("start") + 1, length), " ").alias(
                "passage"
            ),
            length.alias("length"),
            least(length, lit(_SHINGLE_WORDS)).alias("width"),
        )
        .distinct()
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one row per shingle. The rows only stream through generated code."""
    word_positions = _with_words(docs, doc_key().alias("doc_key")).select(
        "*", explode(positions(size("words"))).alias("position")
    )
    shingles = [_shingle_hash(col("position"), width) for width in widths]
    shingle = explode(array(*shingles)) if len(shingles) > 1 else shingles[0]
    return word_positions.select("*", shingle.alias("shingle"))


def _with_rarest_shingle(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each window with its lowest-frequency `shingle` in the corpus and its `offset`."""
    hashes_by_width = (
        when(col("width") == width, _shingle_hash(col("offset"), width))
        for width in range(1, _SHINGLE_WORDS + 1)
    )
    window_shingles = (
        windows.withColumn("words", split("passage", " "))
        .withColumn("offset", explode(positions(col("length") - col("width") + 1)))
        .select(
            "item_id",
            "passage",
            "length",
            "offset",
            coalesce(*hashes_by_width).alias("shingle"),
        )
    )
    frequencies = (
        shingles.join(
            broadcast(window_shingles.select("shingle").distinct()),
            "shingle",
            "left_semi",
        )
        .groupBy("shingle")
        .count()
    )
    rarest = F.min(struct(coalesce("count", lit(0)), "shingle", "offset"))
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("item_id", "passage", "length")
        .agg(rarest.alias("rarest"))
        .select("item_id", "passage", "length", "rarest.shingle", "rarest.offset")
    )


def _verify_window_matches(shingles: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the verified `spans` and item `ids` for each document containing any of `windows`."""
    prefixes = materialize(_with_rarest_shingle(shingles, windows), "prefixes")
    start = col("position") - col("offset")
    end = start + col("length")
    in_bounds = (start >= 0) & (end <= size("words"))
    is_match = array_join(F.slice("words", start + 1, col("length")), " ") == col(
        "passage"
    )
    return (
        shingles.join(broadcast(prefixes), "shingle")
        .filter(when(in_bounds, is_match))
        .groupBy("doc_key", size("words").cast("long").alias("n_words"))
        .agg(
            collect_set(struct(start.alias("start"), end.alias("end"))).alias("spans"),
            collect_set("item_id").alias("ids"),
        )
    )
