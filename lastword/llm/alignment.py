"""Banded alignment of k-mer sequences to find near-duplicate pairs within a block of texts."""

from collections.abc import Iterator, Sequence

import numpy as np

from lastword.llm.order_minhash import OrderMinHash, hash_kmer_occurrences

_INITIAL_BAND_RADIUS = 16
_BITS_PER_KMER = 16


def find_spanning_edges(
    texts: Sequence[np.ndarray], cluster_ids: np.ndarray, minhash: OrderMinHash
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of similar index pairs connecting all clusters that share such a pair.

    `texts` are sequences of word hashes. Texts in the same cluster are never compared, so n near
    duplicates cost about n alignments. Pairs are also pruned when their lengths or parity
    signatures imply too many unmatched k-mers; neither filter produces false negatives.
    """
    order = np.argsort([len(words) for words in texts], kind="stable")
    kmers = [minhash.kmers(texts[index]) for index in order]
    occurrences = [hash_kmer_occurrences(sequence) for sequence in kmers]
    lengths = np.array([len(sequence) for sequence in kmers])
    cluster_ids = cluster_ids[order]
    signatures = _parity_signatures(occurrences, _BITS_PER_KMER * int(lengths.mean()))
    for i, length in enumerate(lengths.tolist()):
        max_edits = minhash.allowed_edits(length)
        start = lengths.searchsorted(length - max_edits)
        candidates = start + np.flatnonzero(cluster_ids[start:i] != cluster_ids[i])
        hamming = np.bitwise_count(signatures[candidates] ^ signatures[i]).sum(
            1, np.int64
        )
        min_edits = (hamming + length - lengths[candidates]) // 2
        for j in candidates[
            min_edits.argsort()[: np.count_nonzero(min_edits <= max_edits)]
        ]:
            if cluster_ids[j] == cluster_ids[i]:
                continue
            common = np.intersect1d(occurrences[i], occurrences[j], assume_unique=True)
            if length - len(common) <= max_edits and within_edit_distance(
                kmers[i], kmers[j], max_edits
            ):
                cluster_ids[cluster_ids == cluster_ids[i]] = cluster_ids[j]
                yield order[i], order[j]


def within_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance is at most `max_edits`.

    Banded alignment gives an upper bound on the distance, so a narrow band is often enough. The
    band is widened until the bound is within `max_edits` or it covers every alignment of that cost.
    """
    length_diff = len(longer) - len(shorter)
    for _ in range(2):
        mismatches = np.flatnonzero(longer[: len(shorter)] != shorter)
        if length_diff + len(mismatches) <= max_edits:
            return True
        prefix_length = mismatches[0] if len(mismatches) else len(shorter)
        longer = longer[prefix_length:][::-1]
        shorter = shorter[prefix_length:][::-1]
    rows, columns = longer.tolist(), shorter.tolist()
    radius = _INITIAL_BAND_RADIUS
    max_radius = (max_edits - length_diff) // 2
    while 2 * radius < max_radius:
        if banded_edit_distance(rows, columns, radius) <= max_edits:
            return True
        radius *= 16
    return (
        max_radius >= 0 and banded_edit_distance(rows, columns, max_radius) <= max_edits
    )


def banded_edit_distance(rows: list[int], columns: list[int], radius: int) -> int:
    """Return the minimum alignment cost within `radius` of the DP matrix's two corner diagonals.

    `rows` is the longer sequence. Myers's bit-vector algorithm computes the band one column at a
    time as vertical deltas: cells that are one more (`vp`) or one less (`vn`) than the cell above.
    `hp` and `hn` are the corresponding horizontal deltas.
    """
    width = len(rows) - len(columns) + 2 * radius + 1
    band_mask = (1 << width) - 1
    bottom_bit = 1 << width - 1
    vp = band_mask
    vn = 0
    score_offset = 0
    top_row = 0
    next_row = 0
    symbol_masks: dict[int, tuple[int, int]] = {}
    for column, symbol in enumerate(columns):
        if column > radius:
            score_offset += (vp & 1) - (vn & 1)
            vp = vp >> 1 | bottom_bit
            vn = vn >> 1
            top_row = top_row + 1
        while next_row < top_row + width and next_row < len(rows):
            start, mask = symbol_masks.get(rows[next_row], (next_row, 0))
            if start < top_row:
                mask >>= top_row - start
                start = top_row if mask else next_row
            symbol_masks[rows[next_row]] = start, mask | 1 << next_row - start
            next_row += 1
        start, mask = symbol_masks.get(symbol, (top_row, 0))
        match_mask = (
            mask << start - top_row if start >= top_row else mask >> top_row - start
        )
        diagonal_zero = ((match_mask & vp) + vp ^ vp) | match_mask | vn
        hp = (vn | ~(diagonal_zero | vp)) << 1 | 1
        hn = (vp & diagonal_zero) << 1
        vp = (hn | ~(diagonal_zero | hp)) & band_mask
        vn = hp & diagonal_zero & band_mask
    row_mask = (1 << len(rows) - top_row) - 1
    return (
        score_offset
        + len(columns)
        + (vp & row_mask).bit_count()
        - (vn & row_mask).bit_count()
    )


def _parity_signatures(hash_sets: Sequence[np.ndarray], n_bits: int) -> np.ndarray:
    """Compute a parity signature for each set by toggling one bit per element.

    The Hamming distance of two signatures is at most the size of their sets' symmetric difference.
    """
    n_bits = 64 * (n_bits // 64 + 1)
    counts = (
        np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
        for hashes in hash_sets
    )
    return np.array([np.packbits(count & 1) for count in counts]).view(np.uint64)
