"""Packing documents into training sequences of fixed length with a grouping genetic algorithm.

A document longer than a sequence is cut into full sequences and one shorter
piece. All shorter pieces are items to be packed. Items are dealt at random to
regions of bounded size. On several islands per region a population of
packings evolves: crossover puts whole well-filled sequences of one parent
into the other, drops the sequences that then hold a piece twice, fills the
others up by exchange with the displaced pieces, and packs the rest by best
fit. Between epochs each island's best packing also moves to the next island,
and the best packing of a region is its result. A region is done early only
when its packing needs no more sequences than the sum of its pieces does.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from govlake.llm import words as W
from govlake.llm.prefix import shuffle_key
from govlake.llm.tables import map_batches, stored, whole_groups
from govlake.llm.tokens import byte_bpe_file, encoder

SEQUENCE = 1024
END_ID = 2
#: Items of a region, on average. Larger regions leave less space unused and take longer.
REGION_ITEMS = 16_384
ISLANDS, EPOCHS = 2, 2
#: Packings on an island, and how many new ones each of its epochs tries.
POPULATION, CHILDREN = 6, 75
#: Share of one parent's sequences that goes into the other, and share of the other parent's own that is opened as well.
MOVED, OPENED = 0.05, 0.05
SEED = 5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Encode ``doc_id, text`` rows, each followed by ``end_id``, and cut those over ``sequence`` ids.

    All pieces but the first are full. Null and empty texts are one piece that
    holds ``end_id`` alone. ``with_ids`` adds each piece's ids as little-endian 32-bit integers.
    """
    cut = partial(_cut, tokenizer_file=tokenizer_file, sequence=sequence, end_id=end_id, with_ids=with_ids)
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES + ", ids binary" * with_ids)


def _cut(batches: Iterable[pa.RecordBatch], tokenizer_file: str, sequence: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer_file)
    for batch in W.slices(batches, most=W.SLICE_BYTES // 2):
        found = encode.encode_batch(batch["text"], end_id)
        total = np.diff(found.bounds)
        pieces = -(-total // sequence)
        first = total - (pieces - 1) * sequence
        row = np.repeat(np.arange(len(total)), pieces)
        number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.where(number > 0, first[row] + (number - 1) * sequence, 0)
        length = np.where(number > 0, sequence, first[row])
        ids, at = found.ids.astype("<u4"), found.bounds[row] + start
        parts = [ids[a : a + n] for a, n in zip(at.tolist(), length.tolist())]
        columns = [batch["doc_id"].take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), pa.array([crc32(x) for x in parts], pa.int64())]
        if with_ids:
            columns.append(pa.array([x.tobytes() for x in parts], pa.binary()))
        yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")] + ["ids"] * with_ids)


def best_fit(sizes: np.ndarray, room: list[int], capacity: int) -> tuple[np.ndarray, list[int]]:
    """Put each size, largest first, where it leaves least room; returns each one's bin and the room left.

    Bins below ``len(room)`` are there before. Bins are filed by the room they
    have, and a bit mask of rooms in use finds the tightest fit at once.
    """
    room = list(room)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for k, left in enumerate(room):
        by_room[left].append(k)
        mask |= 1 << left
    out = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = mask >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            k = by_room[left].pop()
            if not by_room[left]:
                mask ^= 1 << left
        else:
            k, left = len(room), capacity
            room.append(capacity)
        left -= size
        room[k] = left
        by_room[left].append(k)
        mask |= 1 << left
        out[i] = k
    return out, room


def _renumber(bins: np.ndarray) -> np.ndarray:
    """The same packing with gapless numbers."""
    return (np.cumsum(np.bincount(bins) > 0) - 1)[bins]


def _fitness(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> tuple[int, float]:
    """Fewer bins first; of equal numbers, the packing whose fillings differ most has the most room to gain."""
    fill = np.bincount(bins, sizes)
    return -len(fill), float(((fill / capacity) ** 2).sum())


def _fill_up(sizes: np.ndarray, bins: np.ndarray, count: int, capacity: int, chance: np.random.Generator) -> list[int]:
    """Fill each of the ``count`` bins with the loose piece that fits best, added or in exchange for a smaller one.

    Loose pieces have bin -1; ``bins`` is changed in place. Returns the room left.
    """
    held = np.flatnonzero(bins >= 0)
    room = (capacity - np.bincount(bins[held], sizes[held], count)).astype(np.int64)
    inside: dict[int, list[int]] = {k: [] for k in chance.permutation(np.flatnonzero(room)).tolist()}
    held = held[room[bins[held]] > 0]
    for i, k in zip(held.tolist(), bins[held].tolist()):
        inside[k].append(i)
    by_size: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for i in np.flatnonzero(bins < 0).tolist():
        size = int(sizes[i])
        by_size[size].append(i)
        mask |= 1 << size
    left = room.tolist()
    for k, pieces in inside.items():
        gain, out, size = 0, -1, 0
        for i, old in [(-1, 0), *zip(pieces, sizes[pieces].tolist() if pieces else [])]:
            largest = (mask & ((1 << old + left[k] + 1) - 1)).bit_length() - 1
            if largest - old > gain:
                gain, out, size = largest - old, i, largest
        if gain:
            bins[by_size[size].pop()] = k
            left[k] -= gain
            if not by_size[size]:
                mask ^= 1 << size
            if out >= 0:
                bins[out] = -1
                by_size[size - gain].append(out)
                mask |= 1 << size - gain
    return left


def _cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, capacity: int, chance: np.random.Generator) -> np.ndarray:
    """Put some of the full bins of ``other`` into ``one`` and repack what they displace."""
    fill = np.bincount(other, sizes)
    moved = ((fill >= np.median(fill)) & (chance.random(len(fill)) < MOVED))[other]
    # The emptiest bin and some others are opened as well, so that every child tries new combinations.
    own = np.bincount(one, sizes)
    broken = chance.random(len(own)) < OPENED
    broken[own.argmin()] = True
    broken[one[moved]] = True
    out, count = np.full(len(sizes), -1, np.int64), 0
    for part, bins in ((moved, other), (~moved & ~broken[one], one)):
        if part.any():
            out[part] = count + _renumber(bins[part])
            count = int(out.max()) + 1
    room = _fill_up(sizes, out, count, capacity, chance)
    loose = np.flatnonzero(out < 0)
    out[loose], _ = best_fit(sizes[loose], room, capacity)
    return _renumber(out)


def _scattered(sizes: np.ndarray, capacity: int, chance: np.random.Generator) -> np.ndarray:
    """A best-fit packing of a random half of the pieces, then of the others."""
    early = chance.random(len(sizes)) < 0.5
    bins = np.zeros(len(sizes), np.int64)
    bins[early], room = best_fit(sizes[early], [], capacity)
    bins[~early], _ = best_fit(sizes[~early], room, capacity)
    return bins


def _evolve(sizes: np.ndarray, seeds: list[np.ndarray], capacity: int, population: int, children: int, chance: np.random.Generator) -> list[np.ndarray]:
    """The population after ``children`` crossovers, best packing first; without seeds it starts from best-fit packings.

    It ends before that only if the best packing has as few bins as the sum of all sizes allows.
    """
    least = -(-int(sizes.sum()) // capacity)
    rank = lambda bins: (_fitness(sizes, bins, capacity), bins)
    people = sorted(map(rank, seeds or [best_fit(sizes, [], capacity)[0]]), key=lambda x: x[0], reverse=True)
    for _ in range(children):
        if -people[0][0][0] <= least:
            break
        while len(people) < population:
            people.append(rank(_scattered(sizes, capacity, chance)))
        mate = int(chance.integers(1, len(people)))
        child = rank(_cross(sizes, people[0][1], people[mate][1], capacity, chance))
        # Of equal packings the newest comes first and the oldest goes: that leads off plateaus.
        people = sorted([child, *people], key=lambda x: x[0], reverse=True)[:population]
    return [bins for _, bins in people[:population]]


STATE = "region long, island int, home int, place int, sizes binary, bins binary"


def _island(batches: Iterable[pa.RecordBatch], capacity: int, population: int, children: int, seed: list[int]) -> Iterator[pa.RecordBatch]:
    """One epoch on each island: evolve the packings that are there. The best one has place 0 and carries the sizes."""
    schema = pa.schema([("region", pa.int64()), ("island", pa.int32()), ("home", pa.int32()), ("place", pa.int32()), ("sizes", pa.binary()), ("bins", pa.binary())])
    for table in whole_groups(batches, ["region", "island"]):
        groups: dict[tuple, list[dict]] = {}
        for row in table.to_pylist():
            groups.setdefault((row["region"], row["island"]), []).append(row)
        for (region, island), rows in groups.items():
            rows.sort(key=lambda r: (r["home"], r["place"]))
            packed = rows[0]["sizes"]
            sizes = np.frombuffer(packed, "<i4").astype(np.int64)
            seeds = [np.frombuffer(r["bins"], "<i4").astype(np.int64) for r in rows if r["bins"]]
            people = _evolve(sizes, seeds, capacity, population, children, np.random.default_rng([*seed, abs(region), island]))
            for place, bins in enumerate(people):
                row = {"region": region, "island": island, "home": island, "place": place, "sizes": None if place else packed, "bins": bins.astype("<i4").tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema)


def pack(pieces: DataFrame, sequence: int = SEQUENCE, region_items: int = REGION_ITEMS, islands: int = ISLANDS, epochs: int = EPOCHS, population: int = POPULATION, children: int = CHILDREN, seed: int = SEED) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    Every piece is in one sequence, none of which holds more than ``sequence``
    ids; offsets leave no gap. Full pieces have a sequence of their own.
    Repeated rows are packed one by one. Sequence ids are distinct but not gapless.
    """
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    full = pieces.filter(F.col("length") >= sequence).select(*pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    items = pieces.filter(F.col("length") < sequence)
    regions = max(1, round(items.count() / region_items))
    items = items.withColumn("_region", F.pmod(shuffle_key(seed, "_row"), F.lit(regions)))

    listed = items.select("_region", "_row", "length").repartition(regions, "_region").sortWithinPartitions("_region", "_row")
    regional = stored(map_batches(listed, _regions, "region long, sizes binary, rows binary"), "pack_regions")
    state = regional.select("region", F.explode(F.array(*map(F.lit, range(islands)))).alias("island"), "sizes").select("region", "island", F.lit(-1).alias("home"), F.lit(0).alias("place"), "sizes", F.lit(None).cast("binary").alias("bins"))
    for epoch in range(epochs):
        if epoch:  # the best packing of each island also goes to the next one
            travellers = state.filter("place = 0").withColumn("island", ((F.col("island") + 1) % islands).cast("int"))
            state = state.unionByName(travellers)
        grouped = state.repartition(regions * islands, "region", "island").sortWithinPartitions("region", "island", "home")
        evolve = partial(_island, capacity=sequence, population=population, children=children, seed=[seed, epoch])
        state = stored(map_batches(grouped, evolve, STATE), "pack_islands")
    finalists = state.filter("place = 0").select("region", "island", "bins").join(regional, "region").repartition(regions, "region").sortWithinPartitions("region", "island")
    placed = map_batches(finalists, partial(_places, capacity=sequence), "_row long, sequence_id long, offset long")
    return items.drop("_region").join(placed, "_row").unionByName(full).drop("_row")


def _regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each region: the sizes of its items, and which rows they are."""
    for table in whole_groups(batches, ["_region"]):
        region, row, size = (table[c].to_numpy() for c in ("_region", "_row", "length"))
        cuts = [0, *(np.flatnonzero(np.diff(region)) + 1).tolist(), len(region)]
        for a, b in zip(cuts, cuts[1:]):
            yield pa.RecordBatch.from_arrays([pa.array(region[a : a + 1]), pa.array([size[a:b].astype("<i4").tobytes()]), pa.array([row[a:b].astype("<i8").tobytes()])], ["region", "sizes", "rows"])


def _places(batches: Iterable[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Of each region's islands take the best packing, and lay out its sequences."""
    for table in whole_groups(batches, ["region"]):
        best: dict[int, tuple] = {}
        for x in table.to_pylist():
            sizes, bins = np.frombuffer(x["sizes"], "<i4").astype(np.int64), np.frombuffer(x["bins"], "<i4").astype(np.int64)
            rank = _fitness(sizes, bins, capacity)
            if x["region"] not in best or rank > best[x["region"]][0]:
                best[x["region"]] = (rank, sizes, bins, np.frombuffer(x["rows"], "<i8"))
        for region, (_, sizes, bins, rows) in best.items():
            order = np.lexsort((rows, bins))
            sizes, bins, rows = sizes[order], bins[order], rows[order]
            before = np.cumsum(sizes) - sizes
            first = np.searchsorted(bins, bins)
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array((region << 32) + bins), pa.array(before - before[first])], ["_row", "sequence_id", "offset"])


def packing_report(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document stands."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack(cut_documents(docs, tokenizer_file or byte_bpe_file()))
