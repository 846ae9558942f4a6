"""Banded local alignment of two word sequences."""

from __future__ import annotations

from collections.abc import Sequence

MATCH, EDIT = 2, -1
EMPTY_CELL = (0, None)


def align(
    template: Sequence[str], text: Sequence[str], min_offset: int, max_offset: int
) -> list[tuple[int, int]]:
    """Return ``(template index, text index)`` for each matching word in the best local alignment.

    Runs Smith-Waterman on the band where the text index minus the template index is in
    ``[min_offset, max_offset]``. Ties are broken in favor of the alignment that ends first.
    """
    best_cell, prev_row = EMPTY_CELL, {}
    for i, word in enumerate(template):
        current_row, cell = {}, EMPTY_CELL
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(text))):
            diagonal = prev_row.get(j - 1, EMPTY_CELL)
            score, traceback = max(
                diagonal, prev_row.get(j, EMPTY_CELL), cell, key=lambda x: x[0]
            )
            cell = (score + EDIT, traceback) if score + EDIT > 0 else EMPTY_CELL
            if text[j] == word and diagonal[0] + MATCH >= cell[0]:
                cell = (diagonal[0] + MATCH, ((i, j), diagonal[1]))
                best_cell = cell if cell[0] > best_cell[0] else best_cell
            current_row[j] = cell
        prev_row = current_row

    pairs, traceback = [], best_cell[1]
    while traceback:
        pair, traceback = traceback
        pairs.append(pair)
    return pairs[::-1]
