"""Detect benchmark contamination in documents using only built-in Spark functions.

Each document is scanned with roughly item-sized sliding windows, fingerprinted by the SimHash of
their bigrams (Charikar, 2002). Fingerprints within a given Hamming radius match almost exactly in
at least one block, so an equi-join on blocks finds all such pairs (Norouzi et al., 2012).

An edit can move every window outside the radius, so each document shingle is also matched against
each item's anchors: its rarest shingles, chosen so that no passage can reach the threshold without
containing one (prefix filtering; Chaudhuri et al., 2006). Candidates from both methods are then
verified by the exact weighted containment of the item's shingles in the passage.
"""

from __future__ import annotations

from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_count,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    octet_length,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidemill.llm.corpus import select_texts_with_id, sanitize_text
from tidemill.operators.joins import broadcast_if_small, lookup_join
from tidemill.storage import ScratchTables, materialize

FINGERPRINT_BITS = 60

# Maps window size (in bigrams) to stride. Each item uses the largest size for which it contains a
# full window at any start offset. Sizes are odd so that SimHash majority votes cannot tie.
_STRIDES = {3: 1, 5: 1, 7: 2, 11: 3, 15: 4, 23: 6, 31: 8, 45: 12}

_MIN_ITEM_WORDS = 5

# In bytes, not characters, because scripts without spaces carry more information per character.
_MIN_ITEM_BYTES = 12

# An id may have multiple texts. A candidate is verified only against the text it was found in.
_TEXT_KEY = ["doc_id", "version"]

# Masks for the lowest bit of each of 15 four-bit counters and each of 8 one-byte counters.
_NIBBLE_LOW_BIT_MASK = 0x0111111111111111
_BYTE_LOW_BIT_MASK = 0x0101010101010101


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_size: int = 5,
    radius: int = 9,
    blocks: int = 5,
    least_item_bytes: int = _MIN_ITEM_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, similarity, start)`` for each benchmark item found in a document.

    Words are lowercased runs of letters, marks and digits, so case and punctuation are ignored.
    ``similarity`` is the IDF-weighted fraction of the item's shingles found in the passage at word
    offset ``start``, and must be at least ``threshold``. The most similar passage is reported, with
    ties broken by earliest offset. A passage is the item's span, aligned on a shared shingle and
    padded by a quarter of its length on each side. Every passage that meets the threshold is found,
    regardless of ``radius``. For very large benchmarks, fewer ``blocks`` and a smaller radius make
    the fingerprint join more selective.

    An item shorter than a shingle is treated as one shingle, so its words must match consecutively.
    Items under both five words and ``least_item_bytes`` (as space-joined UTF-8) are skipped because
    they could match by chance. Set ``least_item_bytes`` to 0 to include them.

    Null or empty text has no matches, and long text is not truncated. Rows with a null ``doc_id``
    are dropped, and rows sharing one are searched as a single document. Duplicate items are each
    reported under their own ``item_id``, which may be null. Other columns are ignored, and empty
    input produces empty output.
    """
    if blocks < 2 or FINGERPRINT_BITS % blocks:
        raise ValueError(f"blocks must be 2 or more and divide {FINGERPRINT_BITS}")
    texts = select_texts_with_id(docs).withColumn("version", xxhash64("text"))
    tokenized_items = benchmark.select(
        "item_id", _tokenize(sanitize_text()).alias("words")
    )
    tokenized_items = tokenized_items.withColumn("item", xxhash64("words"))
    with ScratchTables() as scratch:
        has_min_words = F.size("words") >= _MIN_ITEM_WORDS
        item_bytes = octet_length(array_join("words", " "))
        is_long_enough = has_min_words | (item_bytes >= max(least_item_bytes, 1))
        items = scratch.table(
            tokenized_items.where(is_long_enough).select("item", "words").distinct(),
            "items",
        )
        index = scratch.table(
            _build_index(items.where(has_min_words), radius, blocks), "index"
        )
        weights = scratch.table(
            _compute_shingle_weights(items, shingle_size), "weights"
        )
        shingle_index = scratch.table(
            _index_shingle_positions(items, weights, shingle_size, threshold), "places"
        )
        anchor_matches = _find_alignments(
            texts, shingle_index.where("is_anchor")
        ).select(*_TEXT_KEY, "item")
        alignments = _find_all_alignments(
            texts, shingle_index, scratch.table(anchor_matches.distinct(), "anchored")
        )
        simhash_matches = scratch.table(
            _find_candidates(texts, index, radius, blocks), "near"
        )
        candidates = scratch.table(
            simhash_matches.unionByName(alignments).distinct(), "candidates"
        )
        sort_key = struct(-col("similarity"), "start", "similarity")
        best_matches = (
            _score_candidates(texts, candidates, weights, shingle_size)
            .where(col("similarity") >= threshold)
            .groupBy("doc_id", "item")
            .agg(F.min(sort_key).alias("best"))
            .join(
                broadcast_if_small(
                    tokenized_items.select("item", "item_id").distinct()
                ),
                "item",
            )
            .groupBy("doc_id", "item_id")
            .agg(F.min("best").alias("best"))
        )
        start = col("best.start").cast("long").alias("start")
        return materialize(
            best_matches.select("doc_id", "item_id", "best.similarity", start), "leaks"
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Drop documents that contain any ``benchmark`` item, preserving all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, threshold).select("doc_id").distinct()
    )
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs["doc_id"] == contaminated_ids["doc_id"],
        "anti",
    )


def simhash(hashes_column: str) -> Column:
    """Compute the bitwise majority of the low 60 bits over an array column of up to 45 hashes.

    Counters are packed into longs so that one addition updates many at once. Four-bit counters
    sum 15 hashes each, then are widened to bytes and biased so that bit 6 indicates a majority.
    """
    hash_exprs = [
        f"coalesce(get({hashes_column}, {i}), 0L)" for i in range(max(_STRIDES))
    ]
    bias = f"(63 - shiftright(size({hashes_column}), 1)) * {_BYTE_LOW_BIT_MASK}"
    majority_bits = []
    for bit in range(4):
        votes = (
            f"(shiftright({expr}, {bit}) & {_NIBBLE_LOW_BIT_MASK})"
            for expr in hash_exprs
        )
        nibble_sums = [" + ".join(group) for group in batched(votes, 15)]
        for shift in (0, 4):
            byte_sums = " + ".join(
                f"(shiftright({sums}, {shift}) & {15 * _BYTE_LOW_BIT_MASK})"
                for sums in nibble_sums
            )
            majority_bits.append(
                f"shiftleft(shiftright({byte_sums} + {bias}, 6) & {_BYTE_LOW_BIT_MASK}, {bit + shift})"
            )
    # Make the column non-nullable so that joins do not recompute it in an inferred null filter.
    return F.expr(f"coalesce({' | '.join(majority_bits)}, 0L)")


def _tokenize(text: Column) -> Column:
    return array_remove(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def _bigram_hashes() -> Column:
    """Hash each bigram in ``words``. With unigrams, frequent words would dominate the SimHash."""
    num_bigrams = greatest(F.size("words") - 1, lit(0))
    left_words = F.slice("words", 1, num_bigrams)
    right_words = F.slice("words", 2, num_bigrams)
    return zip_with(left_words, right_words, lambda left, right: xxhash64(left, right))


def _build_shingles(words: Column, item_length: Column, shingle_size: int) -> Column:
    """Build shingles of ``min(shingle_size, item_length)`` consecutive words."""
    length = least(item_length, lit(shingle_size))
    starts = when(F.size(words) >= length, sequence(lit(1), F.size(words) - length + 1))
    return transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )


def _fingerprint_windows(df: DataFrame, stride: Column, *columns: str) -> DataFrame:
    """Return ``(*columns, size, at, print)`` for every ``stride``-th window over ``hashes``."""
    last_start = F.size("hashes") - col("size")
    starts = df.withColumn(
        "at", explode(when(last_start >= 0, sequence(lit(0), last_start, stride)))
    )
    windows = starts.withColumn("window", F.slice("hashes", col("at") + 1, col("size")))
    return windows.select(*columns, "size", "at", simhash("window").alias("print"))


def _explode_block_keys(blocks: int) -> Column:
    """Explode ``print`` into one join key per block, packing window size, block index and bits."""
    width = FINGERPRINT_BITS // blocks
    keys = (
        shiftleft(col("size").cast("long") * blocks + block, width)
        + shiftright("print", block * width).bitwiseAND((1 << width) - 1)
        for block in range(blocks)
    )
    return explode(array(*keys))


def _build_index(items: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Index each item window under all keys within ``radius // blocks`` bit flips of its blocks."""
    length = F.size("words")
    sizes = (when(length >= size + stride, size) for size, stride in _STRIDES.items())
    hashed_items = items.select(
        "item",
        length.alias("length"),
        greatest(*sizes).alias("size"),
        _bigram_hashes().alias("hashes"),
    )
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for distance in range(radius // blocks + 1)
        for flipped_bits in combinations(range(FINGERPRINT_BITS // blocks), distance)
    ]
    return (
        _fingerprint_windows(hashed_items, lit(1), "item", "length")
        .withColumn("key", _explode_block_keys(blocks))
        .withColumn("flip", explode(lit(flip_masks)))
        .withColumn("key", col("key").bitwiseXOR(col("flip")))
        .withColumnsRenamed({"at": "item_at", "print": "item_print"})
        .drop("flip")
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Return ``(doc_id, version, item, length, start)`` item alignments from SimHash matches."""
    sizes = sorted(size for (size,) in index.select("size").distinct().collect()) or [
        max(_STRIDES)
    ]
    window_params = (
        struct(lit(s).alias("size"), lit(_STRIDES[s]).alias("stride")) for s in sizes
    )
    hashed_texts = (
        texts.select(*_TEXT_KEY, _tokenize(col("text")).alias("words"))
        .select(*_TEXT_KEY, _bigram_hashes().alias("hashes"))
        .select("*", inline(array(*window_params)))
    )
    return (
        _fingerprint_windows(hashed_texts, col("stride"), *_TEXT_KEY)
        .select(*_TEXT_KEY, "at", "print", _explode_block_keys(blocks).alias("key"))
        .join(broadcast_if_small(index.drop("size")), "key")
        .where(bit_count(col("print").bitwiseXOR(col("item_print"))) <= radius)
        .select(
            *_TEXT_KEY, "item", "length", (col("at") - col("item_at")).alias("start")
        )
        .distinct()
    )


def _compute_shingle_weights(items: DataFrame, length: int) -> DataFrame:
    """Return ``(item, shingle, weight)`` with IDF weights normalized to sum to 1 per item."""
    distinct_shingles = array_distinct(
        _build_shingles(col("words"), F.size("words"), length)
    )
    shingles = items.select("item", explode(distinct_shingles).alias("shingle"))
    idf = log1p(items.count() / count("*"))
    idf_by_shingle = shingles.groupBy("shingle").agg(idf.alias("rarity"))
    shingles_with_idf = lookup_join(shingles, idf_by_shingle, ["shingle"])
    totals = shingles_with_idf.groupBy("item").agg(F.sum("rarity").alias("total"))
    weight = (col("rarity") / col("total")).alias("weight")
    return shingles_with_idf.join(totals, "item").select("item", "shingle", weight)


def _index_shingle_positions(
    items: DataFrame, weights: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return ``(item, length, item_at, size, key, is_anchor)`` for each shingle occurrence.

    An item's non-anchor shingles have a total weight below ``threshold``, even after rounding.
    """
    weight_window = Window.partitionBy("item").orderBy(
        "weight", F.length("shingle"), "shingle"
    )
    is_anchor = F.sum("weight").over(weight_window) >= threshold - 1e-8
    shingles = posexplode(_build_shingles(col("words"), F.size("words"), shingle_size))
    words = split("shingle", " ")
    return (
        items.select(
            "item",
            F.size("words").alias("length"),
            shingles.alias("item_at", "shingle"),
        )
        .join(weights.withColumn("is_anchor", is_anchor), ["item", "shingle"])
        .withColumns({"size": F.size(words), "key": xxhash64(words)})
        .select("item", "length", "item_at", "size", "key", "is_anchor")
    )


def _find_alignments(texts: DataFrame, shingle_index: DataFrame) -> DataFrame:
    """Return ``(doc_id, version, item, length, start)`` item alignments from shared shingles."""
    sizes = sorted(
        size for (size,) in shingle_index.select("size").distinct().collect()
    )
    last_start = F.size("words") - col("size")
    join_key = xxhash64(F.slice("words", col("at") + 1, col("size")))
    return (
        texts.select(*_TEXT_KEY, _tokenize(col("text")).alias("words"))
        .withColumn("size", explode(lit(sizes).cast("array<int>")))
        .withColumn("at", explode(when(last_start >= 0, sequence(lit(0), last_start))))
        .select(*_TEXT_KEY, "at", join_key.alias("key"))
        .join(broadcast_if_small(shingle_index.drop("size", "is_anchor")), "key")
        .select(
            *_TEXT_KEY, "item", "length", (col("at") - col("item_at")).alias("start")
        )
    )


def _find_all_alignments(
    texts: DataFrame, shingle_index: DataFrame, anchor_matches: DataFrame
) -> DataFrame:
    """Find alignments on any shared shingle for the text-item pairs in ``anchor_matches``.

    If parts of a copied item were reordered, the best passage may not be aligned on an anchor.
    """
    candidate_texts = texts.join(
        broadcast_if_small(anchor_matches.select("doc_id").distinct()), "doc_id"
    )
    join_keys = [*_TEXT_KEY, "item"]
    return _find_alignments(candidate_texts, shingle_index).join(
        broadcast_if_small(anchor_matches), join_keys, "semi"
    )


def _score_candidates(
    texts: DataFrame, candidates: DataFrame, weights: DataFrame, shingle_size: int
) -> DataFrame:
    """Compute each candidate's ``similarity`` and the ``start`` of its first matching shingle.

    Passages are padded on both sides to allow for inserted words.
    """
    candidate_key = [*_TEXT_KEY, "item", "candidate"]
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id").distinct()), "doc_id"
    )
    candidate_texts = candidate_texts.select(
        *_TEXT_KEY, _tokenize(col("text")).alias("words")
    )
    padding = (col("length") / 4).cast("int")
    passage_start = greatest(col("start") - padding, lit(0))
    passage = F.slice(
        "words",
        passage_start + 1,
        col("start") + col("length") + padding - passage_start,
    )
    shingles = _build_shingles(col("passage"), col("length"), shingle_size)
    return (
        candidates.join(candidate_texts, _TEXT_KEY)
        .withColumn("candidate", col("start"))
        .select(
            *candidate_key,
            "length",
            passage_start.alias("first"),
            passage.alias("passage"),
        )
        .select(*candidate_key, "first", posexplode(shingles))
        .withColumnRenamed("col", "shingle")
        .join(broadcast_if_small(weights, octet_length("shingle")), ["item", "shingle"])
        .groupBy(*candidate_key, "shingle", "weight")
        .agg(F.min(col("first") + col("pos")).alias("start"))
        .groupBy(*candidate_key)
        .agg(
            F.round(F.sum("weight"), 9).alias("similarity"),
            F.min("start").alias("start"),
        )
    )
