"""Find passages that documents share, word for word or with small changes.

Texts that several documents have whole are compared once. In the others, eight words around
any ninth are a seed, so that a passage keeps some seeds even if every fifth word is another
one. Seeds are dealt out by hash, those that only one document holds are dropped, and each
holder of another is matched with the first one, the document of smallest id, so that a passage
that thousands share gives thousands of matches and not millions. Where the parts of a passage
have different first holders, longer seeds find the first document that has them together.

Matches of two documents that stand in the same order in both are chained; gaps cost, and a
Fenwick tree finds the best chain to extend. Chains that add nothing to a longer one are left
out. The words around and between the matches of the others are then aligned, and the stretches
that are long and equal enough are the passages: two notices with other text between are two
passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.store import broadcast_if_small, stored
from skiff.llm.words import LOWER, chunks, hash_ranges, mix64, split_words, texts_of, windows
from skiff.session import ship_package

#: Words that a seed spans, and the place in it that may hold any word. One of SAMPLE is used, by its hash.
SEED, FREE, SAMPLE = 9, 4, 2
#: Longer seeds have no free place; at least one is used from each run of CHOICE.
CHOICE = 12
#: Words without a match that a run of matches may leave out.
RUN_GAP = 9
#: What a skipped word costs a chain; a seed is worth its words.
GAP_COST = 0.05
#: Parts that seeds and documents are dealt into, for each shuffle partition.
PARTS = 8


def seeds(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each hash is the smallest of some run of ``CHOICE`` hashes, or of all, within its text."""
    n = len(hashes)
    chosen, least = np.zeros(n, bool), hashes.copy()
    if not n:
        return chosen
    ends = np.searchsorted(owner, owner, side="right")
    starts = np.searchsorted(owner, owner, side="left")
    at = np.arange(n)
    for j in range(1, CHOICE):
        inside = at[: n - j] + j < ends[: n - j]
        least[: n - j] = np.where(inside, np.minimum(least[: n - j], hashes[j:]), least[: n - j])
    whole = (at + CHOICE <= ends) | (at == starts)
    for j in range(min(CHOICE, n)):
        chosen[j:] |= (hashes[j:] == least[: n - j]) & whole[: n - j] & (at[: n - j] + j < ends[: n - j])
    return chosen


def best_chains(at: np.ndarray, other: np.ndarray, size: np.ndarray | int = SEED) -> list[np.ndarray]:
    """Chains of matches (word ``at`` here, word ``other`` there) that rise in both, the best first.

    A chain is worth the ``size`` of each match less ``GAP_COST`` for each word between its
    matches in either text. Each match belongs to one chain at most.
    """
    order = np.lexsort((-other, at))
    at, other, size = at[order], other[order], np.broadcast_to(size, len(order))[order]
    places = np.searchsorted(np.unique(other), other) + 1
    top = int(places.max()) + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (top + 1)
    scores, before = np.empty(len(at)), np.full(len(at), -1)
    for i, (a, b, n, place) in enumerate(zip(at.tolist(), other.tolist(), size.tolist(), places.tolist(), strict=True)):
        best, k = (-np.inf, -1), place - 1
        while k > 0:
            best = max(best, tree[k])
            k &= k - 1
        gained = best[0] - GAP_COST * (a + b)
        scores[i] = n + max(0.0, gained)
        before[i] = best[1] if gained > 0 else -1
        entry, k = (scores[i] + GAP_COST * (a + b + 2 * n), i), place
        while k <= top:
            tree[k] = max(tree[k], entry)
            k += k & -k
    used, chains = np.zeros(len(at), bool), []
    for i in np.argsort(-scores, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(order[i])
            i = before[i]
        if chain:
            chains.append(np.array(chain[::-1]))
    return chains


def _placed(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs of two stretches of as many words, compared place by place: (start, start, words)."""
    edges = np.flatnonzero(np.diff(np.r_[False, x == y, False])).tolist()
    return [(a, a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True)]


def _between(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs of the words between two matches; insertions and deletions are looked for as well."""
    n = min(len(x), len(y))
    runs = _placed(x[:n], y[:n])
    if sum(r[2] for r in runs) < n - 2:
        blocks = SequenceMatcher(None, x.tolist(), y.tolist(), autojunk=False).get_matching_blocks()[:-1]
        if sum(m.size for m in blocks) > sum(r[2] for r in runs):
            return [(m.a, m.b, m.size) for m in blocks]
    return runs


def _beyond(x: np.ndarray, y: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs of the words that follow a match, place by place as far as that goes.

    Where two words in a row are unlike but most of the next ones occur in both, words were
    inserted or deleted.
    """
    n = min(len(x), len(y))
    unlike = x[:n] != y[:n]
    gaps = np.flatnonzero(unlike[1:] & unlike[:-1])
    if len(gaps):
        k = int(gaps[0])
        if 4 * int(np.isin(x[k : k + 8], y[k:]).sum()) >= 3 * min(8, len(x) - k):
            return _placed(x[:k], y[:k]) + [(k + i, k + j, m) for i, j, m in _between(x[k:], y[k:])]
    return _placed(x[:n], y[:n])


def align(x: np.ndarray, y: np.ndarray, at: np.ndarray, other: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Equal runs of ``x`` and ``y`` in and around a chain's matches: rows of start in ``x``, start in ``y``, words."""
    runs: list[tuple[int, int, int]] = []
    a = b = 0
    for next_a, next_b, n in zip(at.tolist(), other.tolist(), size.tolist(), strict=True):
        # Matches may overlap; words placed already are not placed again.
        done = max(0, a - next_a, b - next_b)
        next_a, next_b, n = next_a + done, next_b + done, n - done
        placed = _placed(x[next_a : next_a + n], y[next_b : next_b + n]) if n > 0 else []
        # Equal hashes of unlike words are no match.
        if 2 * sum(r[2] for r in placed) < n or n <= 0:
            continue
        if runs:
            runs += [(a + i, b + j, m) for i, j, m in _between(x[a:next_a], y[b:next_b])]
        else:
            before = _beyond(x[:next_a][::-1], y[:next_b][::-1])
            runs += [(next_a - i - m, next_b - j - m, m) for i, j, m in before[::-1]]
        runs += [(next_a + i, next_b + j, m) for i, j, m in placed]
        a, b = next_a + n, next_b + n
    if not runs:
        return np.zeros((0, 3), int)
    runs += [(a + i, b + j, n) for i, j, n in _beyond(x[a:], y[b:])]
    joined = np.array(runs)
    starts = np.r_[True, (joined[1:, :2] != joined[:-1, :2] + joined[:-1, 2:]).any(axis=1)]
    return np.c_[joined[starts, :2], np.add.reduceat(joined[:, 2], np.flatnonzero(starts))]


def may_share(x: np.ndarray, y: np.ndarray, min_words: int, percent: int) -> bool:
    """Whether some stretch of ``x`` is long enough and has enough words that occur in ``y`` at all.

    Every passage is such a stretch, so that texts without one need no alignment.
    """
    sums = np.r_[0, np.cumsum(np.where(np.isin(x, y), 100, 0) - percent)]
    return len(x) >= min_words and bool((sums[min_words:] >= np.minimum.accumulate(sums)[: len(sums) - min_words]).any())


def passages_of(runs: np.ndarray, min_words: int, percent: int) -> list[tuple[int, int, int, int, int]]:
    """Stretches of an alignment that are long and equal enough, the longest first.

    Each is its start and end in the one text and in the other, and its number of equal words.
    What lies before and after a passage is searched for more. A few equal words beyond a gap
    of more than half as many do not start or end a passage.
    """
    if not len(runs):
        return []
    starts, ends, equal = runs[:, :2], runs[:, :2] + runs[:, 2:], np.r_[0, np.cumsum(runs[:, 2])]
    gaps = np.r_[0, (starts[1:] - ends[:-1]).max(axis=1), 0]
    opens = (runs[:, 2] >= SEED) | (runs[:, 2] > 2 * gaps[1:])
    closes = (runs[:, 2] >= SEED) | (runs[:, 2] > 2 * gaps[:-1])
    found, ranges = [], [(0, len(runs))]
    while ranges:
        low, high = ranges.pop()
        best = (0, 0, 0)
        last = low + np.flatnonzero(closes[low:high])
        for i in (low + np.flatnonzero(opens[low:high])).tolist():
            spans = ends[last] - starts[i]
            if not len(last) or spans[-1].min() < max(min_words, best[0] + 1):
                break
            longest = spans.max(axis=1)
            fits = np.flatnonzero((spans.min(axis=1) >= min_words) & (100 * (equal[last + 1] - equal[i]) >= percent * longest))
            if len(fits):
                best = max(best, (int(spans[fits[-1]].min()), -i, int(last[fits[-1]])))
        if best[0]:
            i, j = -best[1], best[2]
            found.append((int(starts[i, 0]), int(ends[j, 0]), int(starts[i, 1]), int(ends[j, 1]), int(equal[j + 1] - equal[i])))
            ranges += [(low, i), (j + 1, high)]
    return found


def _lists(keys: np.ndarray, columns: list[pa.Array], names: list[str]) -> pa.RecordBatch:
    """One row for each key, with a list of its values from each column."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
    offsets, order = pa.array(np.r_[starts, len(keys)].astype(np.int32)), pa.array(order)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys[starts].astype(np.int32)), *[pa.ListArray.from_arrays(offsets, c.take(order)) for c in columns]], names
    )


def _flat(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, list[pa.Array]]:
    """The rows of ``_lists`` taken apart: the key of each value, and the columns of values."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return np.zeros(0, np.int64), []
    table = pa.Table.from_batches(held)
    lists = [c.combine_chunks() for c in table.columns[1:]]
    lists = [pa.concat_arrays(c.chunks) if isinstance(c, pa.ChunkedArray) else c for c in lists]
    return np.repeat(table.column(0).to_numpy().astype(np.int64), pc.list_value_length(lists[0]).to_numpy()), [c.flatten() for c in lists]


def spaced(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words around each free place: (hash, text index, first word), as ``windows`` gives them."""
    counts = np.diff(first)
    n = np.maximum(counts - SEED + 1, 0)
    owner = np.repeat(np.arange(len(counts)), n)
    at = np.arange(len(owner)) + (first[:-1] - (np.cumsum(n) - n))[owner]
    factors = mix64(np.arange(1, SEED + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(at), np.uint64)
    for j in range(SEED):
        if j != FREE:
            total += values[at + j] * factors[j]
    return mix64(total), owner, at


def _seeds(batches: Iterator[pa.RecordBatch], sizes: list[int], parts: int) -> Iterator[pa.RecordBatch]:
    """Seeds of each size in some texts, dealt into ``parts`` for each size by the upper half of their hash."""
    for batch in batches:
        for first, _, texts in chunks(texts_of(batch.column(1)), 4 << 20):
            words = split_words(texts)
            values, found = hash_ranges(LOWER[texts.data], words.starts, words.ends), []
            for level, size in enumerate(sizes):
                if level:
                    hashes, owner, at = windows(values, words.first, size)
                    chosen = (words.counts()[owner] >= size) & seeds(hashes, owner)
                else:
                    hashes, owner, at = spaced(values, words.first)
                    chosen = (hashes >> np.uint64(16)) % np.uint64(SAMPLE) == 0
                hashes, owner, at = hashes[chosen], owner[chosen], at[chosen]
                part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
                found.append((part * len(sizes) + level, owner, hashes.astype(np.uint32).view(np.int32), (at - words.first[owner]).astype(np.int32)))
            part, owner, seed, at = (np.concatenate(c) for c in zip(*found, strict=True))
            yield _lists(part, [batch.column(0).take(pa.array(owner + first)), pa.array(seed), pa.array(at)], ["part", "id", "seed", "at"])


def _matches(batches: Iterator[pa.RecordBatch], sizes: list[int], parts: int) -> Iterator[pa.RecordBatch]:
    """Each holder of a seed with the first one, dealt into ``parts`` by document."""
    part, columns = _flat(batches)
    if not len(part):
        return
    ids, seed, at = columns[0], columns[1].to_numpy(), columns[2].to_numpy()
    key = part << 32 | seed.view(np.uint32)
    order = np.argsort(key)
    same = key[order[1:]] == key[order[:-1]]
    order = order[np.r_[False, same] | np.r_[same, False]]
    key, at, ids = key[order], at[order], ids.take(pa.array(order))
    known = ids.unique()
    known = known.take(pc.sort_indices(known))
    rank = pc.index_in(ids, known).to_numpy()
    order = np.lexsort((at, rank, key))
    key, at, rank = key[order], at[order], rank[order]
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, int)
    first = np.repeat(starts, np.diff(np.r_[starts, len(key)]))
    later = np.flatnonzero(rank != rank[first])
    # Where a document repeats a seed, its places are matched with those of the first holder in turn.
    own = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (rank[1:] != rank[:-1])]) if len(key) else np.zeros(0, int)
    times = np.diff(np.r_[own, len(key)])
    turn = np.arange(len(key)) - np.repeat(own, times)
    first = first[later] + turn[later] % np.repeat(times, times)[first[later]]
    names = texts_of(known.cast(pa.string()))
    group = (hash_ranges(names.data, names.bounds[:-1], names.bounds[1:]) % np.uint64(parts)).astype(np.int32)
    size = np.array(sizes, np.int32)[(key[later] >> 32) % len(sizes)]
    yield _lists(
        group[rank[later]],
        [known.take(pa.array(rank[later])), known.take(pa.array(rank[first])), pa.array(at[later]), pa.array(at[first]), pa.array(size)],
        ["part", "id", "other_id", "at", "other_at", "size"],
    )


def _telling(chains: list[tuple[int, np.ndarray]], at: np.ndarray, end: np.ndarray, gaps: np.ndarray, min_words: int) -> list[tuple[int, np.ndarray]]:
    """The chains of one document without those that add less than a seed to longer and certain ones.

    A chain is certain if it is as long as a passage and matches cover four fifths of it.
    """
    covered, kept = np.zeros(int(max(end[c].max() for _, c in chains)), bool), []
    for pair, chain in sorted(chains, key=lambda c: int(at[c[1][0]] - end[c[1][-1]])):
        low, high = int(at[chain[0]]), int(end[chain[-1]])
        if high - low - int(covered[low:high].sum()) < SEED:
            continue
        kept.append((pair, chain))
        if high - low >= min_words and 5 * int((end[chain] - at[chain] - gaps[chain]).sum()) >= 4 * (high - low):
            covered[low:high] = True
    return kept


def _chains(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Matches joined into runs where they follow each other, and runs into chains."""
    part, columns = _flat(batches)
    if not len(part):
        return
    ids, others = columns[0].dictionary_encode(), columns[1].dictionary_encode()
    at, other, size = (c.to_numpy().astype(np.int64) for c in columns[2:])
    pair = ids.indices.to_numpy().astype(np.int64) * len(others.dictionary) + others.indices.to_numpy()
    order = np.lexsort((at, at - other, pair))
    pair, at, other, end = pair[order], at[order], other[order], (at + size)[order]
    line = np.cumsum(np.r_[False, (pair[1:] != pair[:-1]) | (np.diff(at - other) != 0)])
    reach = np.maximum.accumulate(end + (line << 32)) - (line << 32)
    starts = np.flatnonzero(np.r_[True, (line[1:] != line[:-1]) | (at[1:] > reach[:-1] + RUN_GAP)])
    gaps = np.r_[0, np.where(line[1:] == line[:-1], np.maximum(at[1:] - reach[:-1], 0), 0)]
    gaps[starts] = 0
    end = reach[np.r_[starts[1:], len(at)] - 1]
    pair, at, other, gaps = pair[starts], at[starts], other[starts], np.add.reduceat(gaps, starts)
    doc = pair // len(others.dictionary)
    bounds = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1], True])
    chains: list[tuple[int, np.ndarray]] = []
    own: list[tuple[int, np.ndarray]] = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if own and doc[low] != doc[own[0][0]]:
            chains += _telling(own, at, end, gaps, min_words) if len(own) > 1 else own
            own = []
        own += [(low, c + low) for c in (best_chains(at[low:high], other[low:high], (end - at)[low:high]) if high > low + 1 else [np.zeros(1, int)])]
    chains += _telling(own, at, end, gaps, min_words)
    for k in range(0, len(chains), 10_000):
        rows, chosen = zip(*chains[k : k + 10_000], strict=True)
        pairs = pair[list(rows)]
        offsets = pa.array(np.r_[0, np.cumsum([len(c) for c in chosen])].astype(np.int32))
        picked = np.concatenate(chosen)
        yield pa.RecordBatch.from_arrays(
            [
                ids.dictionary.take(pa.array(pairs // len(others.dictionary))), others.dictionary.take(pa.array(pairs % len(others.dictionary))),
                *[pa.ListArray.from_arrays(offsets, pa.array(c[picked].astype(np.int32))) for c in (at, other, end - at)],
            ],
            ["id", "other_id", "at", "other_at", "size"],
        )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of the wanted word ranges of each text."""
    for batch in batches:
        for first, _, texts in chunks(texts_of(batch.column(1))):
            words = split_words(texts)
            hashes = hash_ranges(LOWER[texts.data], words.starts, words.ends).astype(np.uint32).view(np.int32)
            for i in range(len(texts)):
                own, ranges = hashes[words.first[i] : words.first[i + 1]], batch.column(2)[first + i].values
                starts, ends = ranges.field(0).to_numpy(), ranges.field(1).to_numpy()
                for k in range(0, len(starts), 256):
                    parts = [own[a:b] for a, b in zip(starts[k : k + 256], ends[k : k + 256], strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array([first + i] * len(parts))), pa.array(starts[k : k + 256]), pa.array(ends[k : k + 256]),
                            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(p) for p in parts])], pa.int32()), pa.array(np.concatenate(parts))),
                        ],
                        ["id", "from", "to", "words"],
                    )


def _aligned(batches: Iterator[pa.RecordBatch], min_words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
        rows, found = [], []
        for i in range(batch.num_rows):
            x, y, at, other, size = (column[c][i].values.to_numpy() for c in ("words", "other_words", "at", "other_at", "size"))
            if not may_share(x, y, min_words, percent):
                continue
            low, other_low = column["from"][i].as_py(), column["other_from"][i].as_py()
            for a, b, c, d, equal in passages_of(align(x, y, at - low, other - other_low, size), min_words, percent):
                rows.append(i)
                found.append((a + low, b + low, c + other_low, d + other_low, equal))
        taken, numbers = pa.array(rows, pa.int64()), [pa.array([f[k] for f in found], pa.int64()) for k in range(5)]
        yield pa.RecordBatch.from_arrays(
            [column["id"].take(taken), column["other_id"].take(taken), *numbers],
            ["id", "other_id", "start_word", "end_word", "other_start_word", "other_end_word", "n_equal"],
        )


def _with_first_holder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out passages that add less than a seed to those shared with documents of smaller id."""
    for batch in batches:
        lists, kept = batch.column(1), []
        offsets, values = lists.offsets.to_numpy(), lists.values
        starts, ends = values.field("start_word").to_numpy(), values.field("end_word").to_numpy()
        for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            covered = np.zeros(int(ends[low:high].max(initial=0)), bool)
            for i in range(low, high):
                part = covered[starts[i] : ends[i]]
                if len(part) - part.sum() >= SEED:
                    kept.append(i)
                    part[:] = True
        owner = np.searchsorted(offsets, kept, side="right") - 1
        taken = values.take(pa.array(kept, pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner, pa.int64())), *taken.flatten()], ["id", *[f.name for f in taken.type]])


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, percent: int = 80
) -> DataFrame:
    """Passages of ``min_words`` words or more that a document shares with one of smaller id.

    Words are runs of non-white-space with A-Z in lower case; at least ``percent`` % of a
    passage's words are equal in both. Returns ``id_col``, ``start_word``, ``end_word`` (after
    the last), the same of the other document with ``other_`` before the names, and
    ``n_equal``. A passage that many documents share is reported once for each of them, with
    the first that has it.

    * Null, empty and short texts have no passages.
    * Rows without an id are left out, as no result could name them.
    * Of rows that share an id one text is taken, the largest in string order.
    * Other columns are ignored. An empty table gives an empty table.
    """
    ship_package(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    digest = F.sha2("text", 256)
    known = stored(texts.select("id", digest.alias("digest"), F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("n_words")), "digests")
    known = known.groupBy("id").agg(F.max(F.struct("digest", "n_words")).alias("own")).select("id", "own.*").where(F.col("n_words") >= min_words)
    known = stored(known.join(known.groupBy("digest").agg(F.min("id").alias("first_id")), "digest"), "first-copies")
    distinct = broadcast_if_small(known.where("id = first_id").select("id", "digest"))
    texts = texts.join(distinct, (texts["id"] == distinct["id"]) & (digest == distinct["digest"]), "left_semi")

    parts = PARTS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Any run of min_words equal words holds a common seed of the longer size.
    sizes = [SEED, *[n for n in [min_words - CHOICE + 1] if n > SEED]]
    chains = (
        texts.mapInArrow(lambda b: _seeds(b, sizes, parts), f"part int, id array<{kind}>, seed array<int>, at array<int>").repartition("part")
        .mapInArrow(lambda b: _matches(b, sizes, parts), f"part int, id array<{kind}>, other_id array<{kind}>, at array<int>, other_at array<int>, size array<int>")
        .repartition("part").mapInArrow(lambda b: _chains(b, min_words), f"id {kind}, other_id {kind}, at array<int>, other_at array<int>, size array<int>")
    )

    def edge(column: str, last: bool) -> Column:
        if last:
            return F.array_max(F.zip_with(column, "size", lambda start, n: start + n)) + min_words
        return F.greatest(F.lit(0), F.element_at(column, 1) - min_words)

    chains = stored(
        chains.select(
            "*", edge("at", False).alias("from"), edge("at", True).alias("to"),
            edge("other_at", False).alias("other_from"), edge("other_at", True).alias("other_to"),
        ),
        "chains",
    )
    ranges = chains.select("id", "from", "to").union(chains.select("other_id", "other_from", "other_to")).distinct()
    wanted = stored(ranges.groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("ranges")), "ranges")
    slices = stored(
        texts.join(broadcast_if_small(wanted), "id").select("id", "text", "ranges").mapInArrow(_slices, f"id {kind}, from int, to int, words array<int>"),
        "slices",
    )
    other = slices.select(*[F.col(c).alias(f"other_{c}") for c in slices.columns])
    numbers = ["start_word", "end_word", "other_start_word", "other_end_word", "n_equal"]
    fields = ", ".join(f"{n} long" for n in numbers)
    aligned = (
        chains.join(slices, ["id", "from", "to"]).join(other, ["other_id", "other_from", "other_to"])
        .mapInArrow(lambda batches: _aligned(batches, min_words, percent), f"id {kind}, other_id {kind}, {fields}")
    )
    found = (
        aligned.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("other_id", *numbers))).alias("passages"))
        .mapInArrow(_with_first_holder, f"id {kind}, other_id {kind}, {fields}")
    )
    whole = known.where("id <> first_id").select(
        "id", F.col("first_id").alias("other_id"), *[(F.lit(0) if n.endswith("start_word") else F.col("n_words")).cast("long").alias(n) for n in numbers]
    )
    return found.unionByName(whole).select(
        F.col("id").alias(id_col), "start_word", "end_word", F.col("other_id").alias(f"other_{id_col}"), "other_start_word", "other_end_word", "n_equal"
    )


def repeated_passages_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that ``documents`` copy from one another, with small changes or none."""
    return repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
