"""Locate a page's main content from that page alone, using its markup or, as a fallback, its prose distribution."""

from collections import defaultdict
from collections.abc import Callable, Container, Iterable
from itertools import accumulate
from typing import NamedTuple

from ledgerkit.llm.html_outline import Outline, Subtree

# Minimum fraction of link text for a block or element to be classified as a menu.
_MENU_LINK_DENSITY = 0.6
# An unmarked element is the content container if it has over this fraction of its parent's prose, or half and a title.
_CONTAINER_SHARE = 2 / 3
# Minimum length for a single block to count as main content when its markup suggests otherwise.
_STORY_CHARS = 200
# Tags that appear within the main content but are never its container.
_STORY_TAGS = frozenset("blockquote dl figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split())


class Story(NamedTuple):
    """The block indices of the main content, and the detection method: "markup", "prose", or None if not found."""

    blocks: set[int]
    found_by: str | None


def get_block_indices(subtrees: Iterable[Subtree]) -> set[int]:
    """Return the indices of all text blocks in `subtrees`, which may be nested to any depth."""
    blocks, max_stop = set(), 0
    for start, stop in sorted((x.start, x.stop) for x in subtrees):
        blocks.update(range(max(start, max_stop), stop))
        max_stop = max(max_stop, stop)
    return blocks


def _make_subtree_sum(per_block: Iterable[int]) -> Callable[[Subtree], int]:
    prefix_sums = [0, *accumulate(per_block)]
    return lambda subtree: prefix_sums[subtree.stop] - prefix_sums[subtree.start]


class Layout:
    """Layout of one page. Class and id hints are used if their hashes are in `trusted_hashes`, or if it is None."""

    def __init__(
        self, page: Outline, trusted_hashes: Container[int] | None = None
    ) -> None:
        self._page = page
        self._all = set(range(len(page.blocks)))
        self._prose = [
            max(len(text) - links, 0)
            for text, links in zip(page.blocks, page.link_chars, strict=True)
        ]
        self._marked: dict[str | None, list[Subtree]] = defaultdict(list)
        for subtree in page.subtrees:
            self._marked[subtree.role].append(subtree)
            if subtree.hint and (
                trusted_hashes is None or subtree.name in trusted_hashes
            ):
                self._marked[subtree.hint].append(subtree)
        self._articles, self._mains = self._blocks("article"), self._blocks("main")
        explicit_boilerplate = self._blocks("furniture")
        site_headers = self._blocks("header") - self._articles - self._mains
        self._titles = set(
            filter(
                self._prose.__getitem__,
                self._blocks("title") - site_headers - explicit_boilerplate,
            )
        )
        candidates = [*self._marked["named furniture"], *self._marked["form"]]
        self.furniture = explicit_boilerplate | get_block_indices(
            self._not_wrapping(candidates, explicit_boilerplate)
        )

    def count_in(self, blocks: set[int]) -> Callable[[Subtree], int]:
        """Return a function that counts how many of `blocks` a subtree contains."""
        return _make_subtree_sum(map(blocks.__contains__, range(len(self._prose))))

    def has_prose(self, excluded: set[int]) -> bool:
        """Return whether any text other than titles and links remains after removing the `excluded` blocks."""
        return self._weight(self._all - excluded - self._titles) > 0

    def story(self, excluded: set[int]) -> Story:
        """Find the main content among the blocks not in `excluded`, falling back to all of them."""
        remaining = self._all - excluded
        if marked_blocks := self._marked_story(remaining):
            return Story(self._with_title(marked_blocks, remaining), "markup")
        if container := self._container(remaining):
            return Story(
                self._with_title(get_block_indices([container]), remaining), "prose"
            )
        return Story(remaining, None)

    def cleaned(self, content: Story, excluded: set[int]) -> set[int]:
        """Return the blocks left after removing `excluded` and any that the markup places outside `content`."""
        excluded = excluded | self.furniture
        if content.found_by == "markup":
            return content.blocks - excluded
        if content.found_by is None:
            return (
                self._all
                - excluded
                - get_block_indices(
                    [
                        *self._not_wrapping(self._marked["header"], excluded),
                        *self._menus(),
                    ]
                )
            )
        boilerplate = [
            *self._marked["header"],
            *self._marked["furniture word"],
            *self._menus(),
        ]
        return self._all - excluded - (get_block_indices(boilerplate) - content.blocks)

    def _blocks(self, role: str) -> set[int]:
        return get_block_indices(self._marked[role])

    def _weight(self, blocks: set[int]) -> int:
        return sum(map(self._prose.__getitem__, blocks))

    def _prose_in(self, blocks: set[int]) -> Callable[[Subtree], int]:
        return _make_subtree_sum(
            chars * (index in blocks) for index, chars in enumerate(self._prose)
        )

    def _not_wrapping(
        self, candidates: list[Subtree], excluded: set[int]
    ) -> Iterable[Subtree]:
        """Yield candidates that do not wrap the main content, as a form or a `sidebar-left` element sometimes does."""
        if not candidates:
            return
        remaining = self._all - excluded
        markers = (
            self._titles | self._articles | self._mains | self._blocks("named content")
        ) & remaining
        prose_chars = self._prose_in(remaining)
        total_chars = self._weight(remaining)
        count_markers, count_titles, count_main = map(
            self.count_in, (markers, self._titles, self._mains)
        )
        count_article_titles = self.count_in(self._titles & self._articles)
        for x in candidates:
            is_only_content = count_markers(x) == len(markers) and (
                markers or x.stop - x.start > 1 or prose_chars(x) >= _STORY_CHARS
            )
            has_most_content = 2 * prose_chars(x) > total_chars and (
                count_titles(x) or is_only_content
            )
            if not (
                has_most_content
                or count_article_titles(x)
                or 0 < count_main(x) == len(self._mains)
            ):
                yield x

    def _marked_story(self, remaining: set[int]) -> set[int]:
        main = self._mains & remaining
        titles = self._titles & remaining
        count_remaining = self.count_in(remaining)
        body = (main or remaining) - titles
        if articles := list(filter(count_remaining, self._marked["article"])):
            first_titles = {min(titles & main)} if titles & main else titles
            if titled_articles := list(filter(self.count_in(first_titles), articles)):
                return get_block_indices(titled_articles)
            article_chars = self._weight(self._articles & remaining)
            article_start = min(self._articles & remaining)
            intro = set(range(min(first_titles, default=article_start), article_start))
            follows_title = intro and self._weight(intro & body) <= article_chars
            if (
                follows_title
                or article_chars >= self._weight(body - self._articles)
                or not (main or titles)
            ):
                return get_block_indices(articles)
        if main:
            prose_chars = self._prose_in(remaining)
            total_chars = self._weight(body)
            return main - get_block_indices(
                teaser for teaser in articles if 3 * prose_chars(teaser) < total_chars
            )
        hinted_blocks = self._blocks("named content")
        return (
            hinted_blocks
            if 2 * self._weight(hinted_blocks & body) > self._weight(body)
            else set()
        )

    def _container(self, remaining: set[int]) -> Subtree | None:
        """Find the content container by following the child with the most prose, without entering its parts."""
        prose_chars = self._prose_in(remaining)
        count_titles = self.count_in(self._titles & remaining)
        node, is_whole_page = self._page.root, True
        while node.children:
            child = max(node.children, key=prose_chars)
            is_leaf = child.stop - child.start == 1
            is_part = child.tag in _STORY_TAGS or (
                child.tag == "section" and not count_titles(child)
            )
            if not is_whole_page:
                is_part = (
                    is_part or is_leaf or count_titles(node) > 0 == count_titles(child)
                )
                is_part = is_part or any(
                    x.tag in _STORY_TAGS and prose_chars(x) for x in node.children
                )
            if is_part or prose_chars(child) <= (
                0.5 if count_titles(child) else _CONTAINER_SHARE
            ) * prose_chars(node):
                break
            node, is_whole_page = child, child.stop - child.start == len(self._all)
        return None if is_whole_page else node

    def _with_title(self, blocks: set[int], remaining: set[int]) -> set[int]:
        """If `blocks` has no title, add the nearest preceding title and the paragraphs directly after it."""
        first_block = min(blocks)
        preceding_titles = [
            title for title in self._titles & remaining if title < first_block
        ]
        if not preceding_titles or self._titles & blocks & remaining:
            return blocks
        intro_candidates = (
            get_block_indices(x for x in self._page.subtrees if x.tag in ("p", "h2"))
            & remaining
        )
        start = stop = max(preceding_titles)
        while stop + 1 < first_block and stop + 1 in intro_candidates:
            stop += 1
        return blocks | set(range(start, stop + 1))

    def _menus(self) -> list[Subtree]:
        """Return elements with high link density, allowing one caption unless it is the page's only prose block."""
        page = self._page
        is_prose = [
            n < _MENU_LINK_DENSITY * len(text)
            for text, n in zip(page.blocks, page.link_chars, strict=True)
        ]
        chars, link_chars, count_prose = map(
            _make_subtree_sum, (map(len, page.blocks), page.link_chars, is_prose)
        )
        max_captions = int(sum(is_prose) > 1)
        return [
            x
            for x in page.subtrees
            if link_chars(x) >= _MENU_LINK_DENSITY * chars(x)
            and count_prose(x) <= max_captions
        ]
