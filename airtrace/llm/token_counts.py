"""Word-piece counts by a linear longest-match automaton.

The vocabulary is a trie. Where a word leaves it, a failure link leads to the
place reached after taking the longest pieces, and the number of pieces taken
on the way is stored with the link. So one pass over a word's characters gives
the number of pieces of the greedy longest match; the pieces are never built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import LONGEST_REMEMBERED, REMEMBERED, table
from airtrace.llm.vocabulary import SPACE, load_vocabulary, model_path

START, INNER, DEAD = 0, 1, -1


def _bytes(char: str) -> int:
    return len(char.encode("utf-8", "surrogatepass"))


class PieceCounter(dict):
    """The number of pieces of each word. Those of short words are remembered.

    ``starts`` are the pieces that begin a word and ``inner`` those inside one.
    An empty start is a piece of its own before words that no other start fits.
    With ``byte_pieces``, a character inside a word that no piece fits counts as
    its UTF-8 bytes. A word that can't be made up is one unknown piece.
    """

    def __init__(self, starts: Iterable[str], inner: Iterable[str], byte_pieces: bool = False) -> None:
        super().__init__()
        self.byte_pieces = byte_pieces
        self.next: list[dict[str, int]] = [{}, {}]
        whole = {self._add(root, piece) for root, pieces in ((START, starts), (INNER, inner)) for piece in pieces}
        self.fail, self.popped = [DEAD] * len(self.next), [0] * len(self.next)
        if START in whole:
            self.fail[START], self.popped[START] = INNER, 1
        queue = deque([START, INNER])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if child in whole:
                    self.fail[child], self.popped[child] = INNER, 1
                    continue
                if node == INNER:
                    if byte_pieces:
                        self.fail[child], self.popped[child] = INNER, _bytes(char)
                    continue
                at, taken = self._step(self.fail[node], self.popped[node], char)
                if at != DEAD:
                    self.fail[child], self.popped[child] = at, taken

    def _add(self, node: int, piece: str) -> int:
        for char in piece:
            if char not in self.next[node]:
                self.next[node][char] = len(self.next)
                self.next.append({})
            node = self.next[node][char]
        return node

    def _step(self, node: int, taken: int, char: str) -> tuple[int, int]:
        """The place after one more character, and the pieces taken until there."""
        while node != DEAD and char not in self.next[node]:
            if node == INNER and self.byte_pieces:
                return INNER, taken + _bytes(char)
            taken += self.popped[node]
            node = self.fail[node]
        return (node if node == DEAD else self.next[node][char]), taken

    def count(self, word: str) -> int | None:
        """Number of pieces, or None if the vocabulary can't make up the word."""
        node, taken = START, 0
        for char in word:
            node, taken = self._step(node, taken, char)
            if node == DEAD:
                return None
        while node not in (START, INNER):
            taken += self.popped[node]
            node = self.fail[node]
            if node == DEAD:
                return None
        return taken

    def __missing__(self, word: str) -> int:
        found = self.count(word) or 1
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = found
        return found


def count_tokens(
    docs: DataFrame, starts: Iterable[str], inner: Iterable[str], id_col: str = "doc_id", text_col: str = "text",
    byte_pieces: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_tokens. Null and empty texts have 0 of both.

    Words are what ASCII spaces part; ``PieceCounter`` describes their pieces.
    """
    starts, inner = list(starts), list(inner)

    @F.pandas_udf("n_words long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = PieceCounter(starts, inner, byte_pieces)
        same = str.maketrans("\t\n\x0b\x0c\r", "     ")
        for texts in batches:
            words = [[w for w in (text or "").translate(same).split(" ") if w] for text in texts]
            yield pd.DataFrame({"n_words": map(len, words), "n_tokens": [sum(map(pieces.__getitem__, w)) for w in words]})

    return docs.select(F.col(id_col), count(F.col(text_col)).alias("found")).select(id_col, "found.*")


def document_token_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Words and word pieces of every document under a public vocabulary of 32,000 pieces.

    The space mark before a word is a piece of its own where no longer piece
    begins the word, as before digits and Chinese characters.
    """
    pieces = load_vocabulary(model_path(folder)).pieces
    starts = [p[1:] for p in pieces if p[0] == SPACE]
    return count_tokens(table(spark, base, "documents"), starts, pieces, byte_pieces=True)
