"""Repeated and nearly repeated lines across documents, by an exact set-similarity join.

Equal lines collapse first. Each remaining line is a set of words in a global order from
rare to frequent. Two sets with a Jaccard similarity of 0.8 share a word among the first
fifth of each, so only those prefix words are joined. Length, position and a 64-bit
parity map of the words rule out pairs inside the join; the rest are compared word by
word. All steps are DataFrame functions.

Arrays are exploded with the outer variants, though none is empty: for the others Spark
adds a filter on the array's size, which would compute each array a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.sizing import broadcast_if_small, row_count_at_most
from riskframe.llm.common import stored, table

SIMILARITY = 0.8
#: Words are counted in so many cells (a power of two) to order them by rarity.
CELL_BITS = 16
#: So many lines with a prefix word are held against their first before all are joined.
FAMILY = 16
#: Rows of first lines, and places of lines, that are sent to every task, at most.
MAX_HEADS, MAX_PLACES = 500_000, 2_000_000
LOW_BITS = 64 - CELL_BITS
#: White space within a line, the end of a Windows line included.
WHITE = "\t\r\v\f"


def _tokens(line: str) -> Column:
    return F.array_remove(F.split(F.lower(F.col(line)), " "), "")


def _words(line: str) -> Column:
    """64-bit hashes of the distinct lower-case words of a line."""
    return F.array_distinct(F.transform(_tokens(line), lambda w: F.xxhash64(w)))


def _numbers(values: list[int]) -> Column:
    """A constant array."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _rarity(docs: DataFrame, text_col: str) -> Column:
    """An array that ranks words: ``word ^ array[cell of the word]`` sorts rare words first.

    A word's cell is the first 16 bits of its hash. They are replaced by the cell's rank,
    so different words stay different. The array's size is fixed.
    """
    words = F.explode(F.split(F.translate(F.lower(F.col(text_col)), "\n" + WHITE, " " * (1 + len(WHITE))), " "))
    counted = docs.select(words.alias("word")).groupBy(F.shiftrightunsigned(F.xxhash64("word"), LOW_BITS).alias("cell")).count()
    counts = {r["cell"]: r["count"] for r in counted.collect()}
    change = [0] * (1 << CELL_BITS)
    for rank, cell in enumerate(sorted(range(len(change)), key=lambda c: (counts.get(c, 0), c))):
        # Longs are signed, so the lowest rank has the sign bit.
        swap = cell ^ rank ^ len(change) // 2
        change[cell] = (swap - len(change) if swap >= len(change) // 2 else swap) << LOW_BITS
    return _numbers(change)


def _place(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """``place, line`` of every line that has words, and the lines a document may have.

    ``place`` orders lines by document id and line number. It is a long where that fits.
    """
    known = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # A text has no more lines than bytes and one, which is known without splitting it.
    known = known.select("id", F.split("text", "\n").alias("lines"), (F.octet_length("text") + 1).alias("size"))
    most = known.agg(F.max("size").alias("lines"), F.max(F.abs(F.col("id").cast("decimal(20,0)"))).alias("id")).first()
    span = 1 << int(most["lines"] or 1).bit_length()
    kind = "long" if int(most["id"] or 0) * span < 1 << 62 else "decimal(38,0)"
    place = F.col("id").cast(kind) * F.lit(span).cast(kind) + F.col("pos").cast(kind)
    return known.select("id", F.posexplode_outer("lines").alias("pos", "line")).withColumn("line", F.translate("line", WHITE, " " * len(WHITE))).where(F.trim("line") != "").select(place.cast(kind).alias("place"), F.trim("line").alias("line")), span


def _maybe(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with ``maybe``: false only where ``place`` is surely not among ``places``.

    The places become a bit map of 2^23 bits, at most 1 MB however many they are, which is
    why it can be sent to every task.
    """
    spot = F.pmod(F.xxhash64("place"), F.lit(1 << 23)) + 1
    bits = places.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("map"))
    at = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring("map", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(F.lit(1))
    marked = rows.join(F.broadcast(bits), F.bitmap_bucket_number(spot) == F.col("part"), "left")
    return marked.withColumn("maybe", F.coalesce(bit == 1, F.lit(False))).drop("part", "map")


def _only(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` at one of ``places``; few others are shuffled."""
    if row_count_at_most(places, MAX_PLACES):
        return rows.join(F.broadcast(places), "place", "left_semi")
    # Not a semi join: that would be moved before the bit map and shuffle all rows.
    return _maybe(rows, places).where("maybe").drop("maybe").join(places.distinct(), "place")


def _without(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` at none of ``places``; only those that may be there are shuffled."""
    if row_count_at_most(places, MAX_PLACES):
        return rows.join(F.broadcast(places), "place", "left_anti")
    marked = _maybe(rows, places)
    found = marked.where("maybe").drop("maybe").join(places.distinct().withColumn("found", F.lit(1)), "place", "left")
    return marked.where("not maybe").drop("maybe").unionByName(found.where("found is null").drop("found"))


def _ordered(line: str, rarity: Column) -> Column:
    """A line's distinct words from rare to frequent, as numbers."""
    return F.sort_array(F.transform(_words(line), lambda w: w.bitwiseXOR(rarity[F.shiftrightunsigned(w, LOW_BITS)])))


def _prefix(words: str) -> Column:
    """The rarest words, of which two lines share one if they are similar enough."""
    size = F.size(words)
    return F.slice(words, F.lit(1), size - F.ceil(SIMILARITY * size - 1e-9).cast("int") + 1)


def _index(lines: DataFrame, rarity: Column) -> DataFrame:
    """``word, pos, place, size, bits`` for the prefix of each line."""
    bit = _numbers([1 << k for k in range(63)] + [-1 << 63])
    parity = F.aggregate("words", F.lit(0).cast("long"), lambda b, w: b.bitwiseXOR(bit[w.bitwiseAND(F.lit(63))]))
    # What stands beside a generator is computed for each of its rows, so the figures come first.
    sets = lines.select("place", _ordered("line", rarity).alias("words")).select("place", F.size("words").alias("size"), parity.alias("bits"), _prefix("words").alias("prefix"))
    return sets.select("place", "size", "bits", F.posexplode_outer("prefix").alias("pos", "word"))


def _needed(both: Column) -> Column:
    """Words that two lines must share to be similar enough, given the sum of their sizes."""
    return F.ceil(both * (SIMILARITY / (1 + SIMILARITY)) - 1e-9)


def _candidates(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """``place, first`` of lines that share a prefix word and may be similar enough."""
    both = F.col("x.size") + F.col("y.size")
    needed = _needed(both)
    room = F.least(F.col("x.size") - F.col("x.pos"), F.col("y.size") - F.col("y.pos"))
    return later.alias("x").join(
        earlier.alias("y"),
        (F.col("x.word") == F.col("y.word")) & (F.col("x.place") > F.col("y.place"))
        & (F.least("x.size", "y.size") >= SIMILARITY * F.greatest("x.size", "y.size") - 1e-9)
        & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= both - 2 * needed) & (room >= needed),
    ).select(F.col("x.place").alias("place"), F.col("y.place").alias("first")).distinct()


def _places(pairs: DataFrame) -> DataFrame:
    """The places of both lines of each pair."""
    both = pairs.select("place").unionByName(pairs.select(F.col("first").alias("place")))
    return stored(both.distinct(), "pair-places")


def _joined(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """``pairs`` with the columns ``n, own`` of the later line, and ``m, other`` of the first."""
    first = lines.select(F.col("place").alias("first"), F.col("n").alias("m"), F.col("own").alias("other"))
    return pairs.join(lines, "place").join(first, "first")


def _similar(pairs: DataFrame, lines: DataFrame, rarity: Column) -> DataFrame:
    """The pairs whose lines are similar enough, word by word; each line with its first match.

    Prefixes are compared before whole lines, which are several times as long. Up to where
    the shorter reach ends, a word that only one prefix has is missing from the other line.
    """
    pairs = stored(pairs, "line-pairs")
    # Stored, so that a line's words are hashed once and not for each of its pairs.
    words = stored(_only(lines, _places(pairs)).select("place", _ordered("line", rarity).alias("own")).select("place", F.size("own").alias("n"), "own"), "line-words")
    both = F.col("n") + F.col("m")
    reach = F.least(F.element_at("own", -1), F.element_at("other", -1))
    alone = F.concat(F.array_except("own", "other"), F.array_except("other", "own"))
    close = _joined(pairs, words.select("place", "n", _prefix("own").alias("own"))).select("place", "first", both.alias("both"), reach.alias("reach"), alone.alias("alone"))
    close = stored(close.where(F.size(F.filter("alone", lambda w: w <= F.col("reach"))) <= F.col("both") - 2 * _needed(F.col("both"))).select("place", "first"), "close-pairs")
    similar = _joined(close, _only(words, _places(close))).where(F.size(F.array_intersect("own", "other")) >= _needed(both))
    return stored(similar.groupBy("place").agg(F.min("first").alias("first")), "similar-lines")


def _near(lines: DataFrame, same: DataFrame, rarity: Column) -> DataFrame:
    """``place, first``: lines, but for those at the places ``same``, that nearly repeat an earlier one.

    Where many lines share a prefix word, they are first held against the earliest of them
    alone. That settles families of near copies in one step for each line; only lines still
    without a match are joined with all others.
    """
    index = stored(_index(_without(lines, same), rarity), "line-index")
    heads = index.groupBy("word").agg(F.count("*").alias("n"), F.min("place").alias("place")).where(F.col("n") >= FAMILY).drop("n")
    heads = stored(index.join(broadcast_if_small(stored(heads, "line-families"), MAX_HEADS), ["word", "place"]), "line-heads")
    settled = _similar(_candidates(index, broadcast_if_small(heads, MAX_HEADS)), lines, rarity)
    return settled.unionByName(_similar(_candidates(_without(index, settled.select("place")), index), lines, rarity))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line_no, first_doc_id, first_line_no`` of every line that repeats an earlier one.

    Lines are ordered by document id and number (from 0). A line counts as repeated if an
    earlier one has the same words but for case, or a Jaccard similarity of 0.8 or more
    over the sets of words. Blank lines never do. Null texts have no lines, and documents
    without an id are left out. Rows that repeat an id and its text count once.
    """
    lines, span = _place(docs, id_col, text_col)
    keyed = stored(lines.select("place", F.xxhash64(F.lower("line")).alias("a"), F.xxhash64(F.lower("line"), F.lit(1)).alias("b")), "line-keys")
    firsts = keyed.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    same = stored(keyed.join(firsts, ["a", "b"]).where("place > first").select("place", "first").distinct(), "same-lines")
    found = same.unionByName(_near(lines, same.select("place"), _rarity(docs, text_col)))
    return found.select(*(
        column for c, prefix in (("place", ""), ("first", "first_")) for column in (
            F.expr(f"({c} - pmod({c}, {span})) div {span}").cast("long").alias(f"{prefix}doc_id"),
            F.expr(f"pmod({c}, {span})").cast("long").alias(f"{prefix}line_no"),
        )
    ))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; other columns stay as they are.

    A text that only had such lines becomes empty. Null texts stay null.
    """
    gone = repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone_lines"))
    own = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).cast("long").alias("doc_id"))
    lines = F.split(F.col(f"row.`{text_col}`"), "\n")
    kept = F.filter(lines, lambda _, at: ~F.array_contains("gone_lines", at.cast("long")))
    text = F.when(F.col("gone_lines").isNull(), F.col(f"row.`{text_col}`")).otherwise(F.array_join(kept, "\n"))
    return own.join(gone, "doc_id", "left").select(*(text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of ``documents`` that repeats or nearly repeats an earlier one."""
    return repeated_lines(table(spark, data_dir, "documents"))
