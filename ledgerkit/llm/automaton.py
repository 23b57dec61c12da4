"""A deterministic finite automaton (DFA) that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). With
no merges, the DFA has a single state that accepts any base token. Each merge `left right -> merged` then updates
it: wherever `left` can be followed by `right`, a `merged` transition skips both, and `left` is redirected
to a new copy of its target state that has no `right` transition.

All transitions with the same label share a target state, so the transition table has two parts: the target state of
each token, and a bitmask per state with one bit per label group, set if the state has no such transition.
"""

from collections.abc import Sequence

Merge = tuple[int, int, int]


def _assign_label_columns(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[list[int], list[range]]:
    """Return each token's transition table column and, for each merge, the columns removed from its new state.

    `merged` has the same source states as `left`, so it starts in the same label group. A merge moves
    `right` into its own subgroup, which also includes the tokens later derived from it. Numbering the
    groups depth-first makes that subgroup a contiguous range of columns.
    """
    groups, parents = [0] * n_tokens, [0]
    for left, right, merged in merges:
        parents.append(groups[right])
        groups[right] = len(parents) - 1
        groups[merged] = groups[left]
    used_groups = set(groups)
    own_widths = [int(group in used_groups) for group in range(len(parents))]
    widths = own_widths.copy()
    for group in reversed(range(1, len(parents))):
        widths[parents[group]] += widths[group]
    starts = [0] * len(parents)
    next_free = own_widths.copy()
    for group, parent in enumerate(parents[1:], 1):
        starts[group] = next_free[parent]
        next_free[parent] += widths[group]
        next_free[group] += starts[group]
    return [starts[group] for group in groups], [
        range(start, start + n) for start, n in zip(starts[1:], widths[1:], strict=True)
    ]


class TokenAutomaton:
    """The compiled transition table. States are row offsets; `START` has a transition for every usable token."""

    START = 0

    def __init__(self, n_tokens: int, merges: Sequence[Merge]) -> None:
        columns, removed_ranges = _assign_label_columns(n_tokens, merges)
        pending_tokens = {merged for _, _, merged in merges}
        self.is_usable = [token not in pending_tokens for token in range(n_tokens)]
        # During construction, a state is represented as an integer bitmask of its missing columns.
        target = [0] * n_tokens
        for (left, right, merged), removed_columns in zip(
            merges, removed_ranges, strict=True
        ):
            if (
                merged not in pending_tokens
                or left in pending_tokens
                or right in pending_tokens
            ):
                raise ValueError(
                    "each token must be made by one merge, before any merge that uses it"
                )
            pending_tokens.remove(merged)
            if (
                self.is_usable[left]
                and self.is_usable[right]
                and not target[left] >> columns[right] & 1
            ):
                self.is_usable[merged] = True
                target[merged] = target[right]
                target[left] |= (1 << len(removed_columns)) - 1 << removed_columns.start

        row_bytes = max(columns) // 8 + 1
        row_offsets = {0: self.START}
        self.target = [
            row_offsets.setdefault(state, len(row_offsets) * row_bytes)
            for state in target
        ]
        self.missing = bytearray(len(row_offsets) * row_bytes)
        for state, offset in row_offsets.items():
            self.missing[offset : offset + row_bytes] = state.to_bytes(
                row_bytes, "little"
            )
        self.column_byte = [column >> 3 for column in columns]
        self.column_bit = [1 << (column & 7) for column in columns]

    def has_arc(self, state: int, token: int) -> bool:
        """Return whether `state` has a transition for `token`, which must be usable."""
        return (
            not self.missing[state + self.column_byte[token]] & self.column_bit[token]
        )
