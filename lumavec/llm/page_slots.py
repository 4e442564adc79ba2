"""Match a tokenized page against its host's template. Runs on executors."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from lumavec.llm.page_tokens import (
    ARTICLE,
    CONTAINER,
    FURNITURE,
    HEADING,
    HEADLINE,
    LINKS,
    OPEN,
    TEXT,
)

# Minimum fraction of the prose that the main content slot must contain.
MAIN_CONTENT_RATIO = 0.6
# Lower minimum for a slot that contains the page's headline and the paragraphs below it.
HEADLINED_CONTENT_RATIO = 0.25
# Prose in repeated records, such as comments and teasers, is down-weighted by this factor.
RECORD_DISCOUNT = 4
# A text that shares its role with variable texts is treated as template only if it appears on at least this many pages.
MIN_CONFIDENT_PAGES = 5


class TokenClass(NamedTuple):
    """An equivalence class of ``members`` with the same occurrence ``vector``.

    ``shares`` holds the fraction of the prose under each member, across the pages of the class.
    """

    vector: int
    pages: int
    repeats: bool
    members: list[int]
    shares: list[float]


class Template:
    def __init__(self, classes: list[TokenClass]):
        self.classes = {
            token: token_class
            for token_class in classes
            for token in token_class.members
        }
        self.shares = {
            token: share
            for token_class in classes
            for token, share in zip(token_class.members, token_class.shares)
        }


class Page:
    """A tokenized page, indexed by token position. An element's position is that of its opening tag; the root is at 0."""

    def __init__(self, tokens: np.ndarray, template: Template):
        self.template = template
        self.hashes, self.parents, self.flags = (
            tokens[name].tolist() for name in ("hash", "parent", "flags")
        )
        self.elements, self.texts = (
            np.flatnonzero(tokens["kind"] == kind).tolist() for kind in (OPEN, TEXT)
        )
        self._prose = tokens["prose"].tolist()
        for pos in (*self.elements[1:], *self.texts):
            self.flags[pos] |= self.flags[self.parents[pos]] & FURNITURE
        self._candidates = [
            pos for pos in self.texts if not self.flags[pos] & (FURNITURE | LINKS)
        ]
        self._counts = Counter(self.hashes[pos] for pos in self.elements)

    def valid_classes(self) -> dict[int, list[int]]:
        """Map the vector of each class that is ordered and nested on this page to the positions of its first occurrence."""
        positions = defaultdict(list)
        invalid = set()
        open_stack = []
        for pos, token in enumerate(self.hashes):
            if token_class := self.template.classes.get(token):
                seen, size = positions[token_class.vector], len(token_class.members)
                member_index = len(seen) % size
                seen.append(pos)
                if self.hashes[seen[member_index]] != token:
                    invalid.add(token_class.vector)
                if member_index == 0:
                    open_stack.append(token_class.vector)
                # A class that opens between two consecutive members of this class must also close between them.
                while (
                    token_class.vector in open_stack
                    and open_stack[-1] != token_class.vector
                ):
                    invalid.add(open_stack.pop())
                if member_index == size - 1 and token_class.vector in open_stack:
                    open_stack.pop()
        invalid.update(open_stack)
        sizes = {
            vector: len(self.template.classes[self.hashes[seen[0]]].members)
            for vector, seen in positions.items()
        }
        return {
            vector: seen[: sizes[vector]]
            for vector, seen in positions.items()
            if vector not in invalid
        }

    def prose_under(self) -> list[int]:
        """Return the amount of prose in the subtree at each position, excluding boilerplate and template text."""
        prose = [0] * len(self.hashes)
        for pos in self._variable_texts():
            prose[self.parents[pos]] += self._prose[pos]
        for pos in reversed(self.elements[1:]):
            is_record = self.flags[pos] & CONTAINER and self._repeats(pos)
            prose[self.parents[pos]] += (
                prose[pos] // RECORD_DISCOUNT if is_record else prose[pos]
            )
        return prose

    def main_blocks(self) -> tuple[list[bool], bool]:
        """Return a mask of the text blocks in the article, and whether the template located it."""
        slot = self._innermost(
            0,
            lambda pos: self.template.shares.get(self.hashes[pos], 0)
            >= MAIN_CONTENT_RATIO,
        )
        subtree = self._inside(self._article(slot))
        selected = {
            pos for pos in self._variable_texts() if self.parents[pos] in subtree
        }
        # Keep a heading with the text that follows it, even if it is part of the template or precedes the slot.
        for heading, next_text in zip(self._candidates[-2::-1], self._candidates[::-1]):
            heading_mask = HEADING if self.parents[heading] in subtree else HEADLINE
            if (
                next_text in selected
                and self.flags[heading] & heading_mask
                and not self.flags[next_text] & heading_mask & HEADLINE
            ):
                selected.add(heading)
        return [pos in selected for pos in self.texts], slot > 0

    def _article(self, slot: int) -> int:
        """Return the position of the article element. Elements not in the template are scored on this page alone."""
        prose = self.prose_under()
        texts = self._variable_texts()
        shares = self.template.shares
        min_prose = max(MAIN_CONTENT_RATIO * prose[slot], 1)
        region = self._innermost(
            slot, lambda pos: self.hashes[pos] not in shares and prose[pos] >= min_prose
        )

        def is_content_container(pos: int) -> bool:
            share = shares.get(self.hashes[pos], prose[pos] / max(prose[0], 1))
            return (
                bool(self.flags[pos] & CONTAINER)
                and share >= HEADLINED_CONTENT_RATIO
                and not self._repeats(pos)
            )

        headlines = [pos for pos in texts if self.flags[pos] & HEADLINE]
        if len(headlines) == 1:
            headline_container = next(
                filter(is_content_container, self._ancestors(headlines[0])), 0
            )
            subtree = self._inside(headline_container)
            if (
                region not in subtree
                and sum(self.parents[pos] in subtree for pos in texts) > 2
            ):
                region = headline_container
        return next(
            (pos for pos in self._ancestors(region) if self.flags[pos] & ARTICLE),
            region,
        )

    def _variable_texts(self) -> list[int]:
        """Return the positions of the texts that are not part of the template.

        If there are none, the template was learned from duplicates of one article, so return all candidates.
        """
        classes = self.template.classes
        hashes = self.hashes
        data_roles = {
            hashes[self.parents[pos]]
            for pos in self._candidates
            if hashes[pos] not in classes
        }

        def is_variable(pos: int) -> bool:
            token_class = classes.get(hashes[pos])
            return (
                not token_class
                or token_class.pages < MIN_CONFIDENT_PAGES
                and hashes[self.parents[pos]] in data_roles
            )

        return list(filter(is_variable, self._candidates)) or self._candidates

    def _repeats(self, pos: int) -> bool:
        token_class = self.template.classes.get(self.hashes[pos])
        return (
            token_class.repeats if token_class else self._counts[self.hashes[pos]] > 1
        )

    def _innermost(self, root: int, predicate: Callable[[int], bool]) -> int:
        """Return the last non-repeating container under ``root`` that satisfies ``predicate`` and is not a single block."""
        subtree = self._inside(root)
        child_counts = Counter(self.parents)
        for pos in self.elements:
            # The child count includes the closing tag.
            if (
                pos in subtree
                and self.flags[pos] & CONTAINER
                and (child_counts[pos] > 2 or pos + 1 in subtree)
            ):
                if predicate(pos) and not self._repeats(pos):
                    root = pos
        return root

    def _inside(self, root: int) -> set[int]:
        subtree = {root}
        for pos in self.elements:
            if self.parents[pos] in subtree:
                subtree.add(pos)
        return subtree

    def _ancestors(self, pos: int) -> Iterator[int]:
        while pos >= 0:
            yield pos
            pos = self.parents[pos]
