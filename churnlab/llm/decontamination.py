"""Finding benchmark questions in documents, also after their numbers and names were changed.

Texts become templates: numbers, capitalised names and units turn into typed
slots, everything else stays as lower-case words without punctuation.  Windows
of a document's template are hash-joined with the windows of all benchmark
items.  A window only counts if its slots are filled consistently: slots that
hold equal values in the item must hold equal values in the document, and
different ones different values.  Windows of little but numbers and names say
too little as templates and count where they recur word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlab.llm import keyfilter
from churnlab.llm.wordhash import mix, range_hashes, text_bytes, windows, word_ranges

#: Template tokens in a window, and how many of them must be plain words.
WINDOW, MIN_WORDS = 8, 5
#: Items of fewer tokens are too short to tell from ordinary text.
MIN_ITEM = 5
#: Share of all windows of an item that a document must hold to leak it.
SHARE = 0.3
#: So many windows of an item in a row leak it too, however long it is.
RUN = 16

#: Measures that follow numbers and may be exchanged with them.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degrees"
)

_TOKEN = np.zeros(256, dtype=bool)
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    _TOKEN[_low:_high] = True
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
#: Sets the keys of windows compared word for word apart from templates.
_LITERAL = np.uint64(17)
_WINDOW_SQL = "id long, length int, place int, template long, slots long, words long"


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hashes(data, starts, ends, fold_case=True)


_units = text_bytes(UNITS)
_UNIT_HASHES = np.sort(_hashes(_units, *word_ranges(_units)))


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per token of a text: hash of its word, hash of its template form, and whether it is a slot.

    Digit groups joined by a point or comma are one number.
    """
    data = text_bytes(text)
    starts, ends = word_ranges(data, _TOKEN)
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, bool)
    number = (data[starts] >= 48) & (data[starts] < 58)
    joined = np.zeros(len(starts), dtype=bool)
    joined[1:] = number[1:] & number[:-1] & (starts[1:] == ends[:-1] + 1) & np.isin(data[ends[:-1]], (44, 46))
    last = np.append(np.flatnonzero(~joined)[1:], len(starts)) - 1
    starts, ends, number = starts[~joined], ends[last], number[~joined]
    second = data[np.minimum(starts + 1, len(data) - 1)]
    accented = (data[starts] == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    name = ((data[starts] >= 65) & (data[starts] < 91) & (second >= 97) & (ends - starts > 1)) | accented
    words = _hashes(data, starts, ends)
    near = np.minimum(np.searchsorted(_UNIT_HASHES, words), len(_UNIT_HASHES) - 1)
    unit = (_UNIT_HASHES[near] == words) & np.concatenate(([False], number[:-1]))
    form = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, words)))
    return words, form, number | unit | name


def slot_patterns(words: np.ndarray, slot: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """For each window, a hash of which of its slots hold equal values, whatever the values are."""
    order = np.argsort(words, kind="stable")
    back = np.zeros(len(words), dtype=np.int64)
    same = words[order][1:] == words[order][:-1]
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    pattern = np.zeros(len(places), dtype=np.uint64)
    for i in range(size):
        steps = back[places + i]
        pattern = pattern * np.uint64(1 + 2 * size) + np.where(slot[places + i] & (steps <= i), steps, 0).astype(np.uint64)
    return mix(pattern)


def sequences(words: np.ndarray, lengths: list[int], wanted: np.ndarray | None = None) -> list[np.ndarray]:
    """Runs of words of the given ascending lengths, as rows of a window table, equal ones once.

    With the filter ``wanted``, only those that may be in it; otherwise only the
    run at the start.  A run's hash joins those of its first and its last 2**k
    words, which together cover it, so many lengths cost little more than one.
    """
    found = []
    hashes, size, heads = words, 1, None
    for length in lengths:
        if not 0 < length <= len(words):
            continue
        while 2 * size <= length:
            hashes, size, heads = mix(np.uint64(3) * hashes[:-size] + hashes[size:]), 2 * size, None
        if heads is None:
            heads = np.zeros(1, dtype=np.int64) if wanted is None else np.flatnonzero(keyfilter.hits(wanted, hashes))
        places = heads[heads + length <= len(words)]
        whole = mix(np.uint64(3) * hashes[places] + hashes[places + length - size] + np.uint64(length))
        whole, first = np.unique(whole, return_index=True)
        places = places[first]
        if wanted is not None:
            keep = keyfilter.hits(wanted, whole)
            whole, places = whole[keep], places[keep]
        if len(places):
            whole = whole.view(np.int64)
            found.append(np.stack([np.full(len(places), length), places, whole, hashes[places].view(np.int64), whole]))
    return found


def _windows(sizes: list[int], lengths: list[int], wanted: Broadcast | None = None):
    """Windows of (id, text) rows, with length 0, and word sequences that stand for a whole item.

    A window with fewer than MIN_WORDS plain words has its words for a template.
    With ``wanted``, all that may be in that filter; otherwise those of items:
    the whole sequence only where every window has so few plain words.
    """

    def rows(places: np.ndarray, *keys: np.ndarray) -> np.ndarray:
        return np.stack([np.zeros(len(places), np.int64), places, *(key.view(np.int64) for key in keys)])

    def one(text: str | None) -> list[np.ndarray]:
        words, form, slot = template(text)
        if wanted is None and len(words) < MIN_ITEM:
            return []
        plain = np.concatenate(([0], np.cumsum(~slot)))
        found = []
        for size in sizes if wanted is not None else [min(WINDOW, len(words))]:
            hashes, literal = windows(form, size), windows(words, size)
            telling = plain[size:][: len(hashes)] - plain[: len(hashes)] >= MIN_WORDS
            places, rest = np.flatnonzero(telling), np.flatnonzero(~telling) if size == WINDOW else np.empty(0, np.int64)
            if wanted is None and not len(places):
                break
            literals = mix(literal[rest] + _LITERAL)
            if wanted is not None:
                places = places[keyfilter.hits(wanted.value, hashes[places])]
                known = keyfilter.hits(wanted.value, literals)
                rest, literals = rest[known], literals[known]
            if len(places):
                found.append(rows(places, hashes[places], slot_patterns(words, slot, places, size), literal[places]))
            if len(rest):
                found.append(rows(rest, literals, literals, literal[rest]))
        if wanted is not None:
            return found + sequences(words, lengths, wanted.value)
        return found or sequences(words, [len(words)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                found = [(key, x) for key, text in zip(part.column(0).to_pylist(), part.column(1)) for x in one(text.as_py())]
                if found:
                    values = np.concatenate([x for _, x in found], axis=1)
                    ids = np.repeat([key for key, _ in found], [x.shape[1] for _, x in found])
                    kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), *(pa.array(v.astype(k.to_pandas_dtype())) for v, k in zip(values, kinds))],
                        names=[field.split()[0] for field in _WINDOW_SQL.split(", ")],
                    )

    return run


def leaks(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """The benchmark items that documents hold, word for word or with other numbers, names and units.

    Takes ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).  A
    document leaks an item when it holds ``share`` of all its windows, or RUN of
    them in a row.  Returns doc_id, item_id, the share found, and ``verbatim``,
    whether all windows found have the item's own words.  An item of fewer than
    WINDOW tokens is one window.  An item whose windows all have fewer than
    MIN_WORDS plain words is found where all its words follow each other.
    Items of fewer than MIN_ITEM tokens are not looked for.  Null texts, rows
    without an id and items without a word hold nothing.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    items = items.mapInArrow(_windows([], []), _WINDOW_SQL).distinct()
    own = Window.partitionBy("id")
    counted = items.withColumn("total", F.count(F.lit(1)).over(own)).withColumn("number", F.dense_rank().over(own.orderBy("place")))
    short = [WINDOW - 1 - i for i in range(WINDOW - MIN_WORDS)]
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    lengths = sorted(r.length for r in items.where("length > 0").select("length").distinct().collect())
    wanted = keyfilter.build(items.select(F.explode(F.array("template", "slots")).alias("key")), "key")
    found = texts.mapInArrow(_windows([WINDOW, *short], lengths, wanted), _WINDOW_SQL)
    item = counted.select(
        F.col("id").alias("item_id"), F.col("place").alias("item_place"), "template", "slots", "total", "number",
        F.col("words").alias("item_words"),
    )
    aligned = Window.partitionBy("id", "item_id", F.col("place") - F.col("item_place")).orderBy("number")
    in_a_row = F.size(F.collect_set("number").over(aligned.rangeBetween(1 - RUN, 0))) == RUN
    return (
        found.join(item, ["template", "slots"])
        .withColumn("run", in_a_row)
        .groupBy(F.col("id").alias("doc_id"), "item_id", "total", "item_place")
        .agg(F.max(F.col("words") == F.col("item_words")).alias("same"), F.max("run").alias("run"))
        .groupBy("doc_id", "item_id", "total")
        .agg(F.count(F.lit(1)).alias("n"), F.min("same").alias("verbatim"), F.max("run").alias("run"))
        .withColumn("share", F.col("n") / F.col("total"))
        .where((F.col("share") >= share) | F.col("run"))
        .select("doc_id", "item_id", "share", "verbatim")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, all columns as they were."""
    leaked = leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
