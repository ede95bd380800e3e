"""SentencePiece encoding and decoding by a max-plus parallel scan.

The encoding of a text is the sequence of vocabulary pieces with the highest
sum of scores. Texts up to a chunk's length are encoded whole. A longer text
is split into chunks of equal length, and a piece may lie across a border. What
matters at a border is only how many characters of the next chunk the last
piece takes, so each chunk yields a matrix: the best score from each number of
characters taken at its start to each number taken past its end. These matrices
combine associatively under (max, +); they tell which state the best encoding
has at each border, and then each chunk is traced back on its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrace.llm.common import LONGEST_REMEMBERED, REMEMBERED, map_slices, table, written
from airtrace.llm.vocabulary import SPACE, Vocabulary, load_vocabulary, model_path

CHUNK_CHARS = 1 << 15
#: Texts that are encoded together.
ROWS = 200
#: Words of up to so many characters are encoded together, so many at a time.
SHORT_WORD, WORDS_AT_ONCE = 24, 20_000
NONE = -(1 << 60)


def trie(scores: dict[str, int]) -> dict:
    """Pieces by their characters: each leads to a score, None where no piece ends, and what may follow."""
    first: dict = {}
    for piece, score in scores.items():
        following = first
        for character in piece[:-1]:
            following = following.setdefault(character, [None, {}])[1]
        following.setdefault(piece[-1], [None, {}])[0] = score
    return first


class WordTable:
    """Best pieces of many short words at once, by the same rule as ``Encoder.scores``.

    Beginnings of pieces are numbered by length and then alphabet, which puts
    the pairs of a beginning and its next character in order as well.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        pieces = vocabulary.pieces
        beginnings = sorted({p[:k] for p in pieces for k in range(1, len(p) + 1)}, key=lambda p: (len(p), p))
        numbers = {"": 0} | {p: i for i, p in enumerate(beginnings, 1)}
        self.steps = np.array([numbers[p[:-1]] << 21 | ord(p[-1]) for p in beginnings] + [1 << 62])
        self.ids, self.scores = np.array([pieces.get(p, (-1, NONE)) for p in numbers]).T.copy()

    def follow(self, beginnings: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """The numbers of the beginnings that are longer by a character, 0 where there is none."""
        steps = beginnings << 21 | characters
        found = np.searchsorted(self.steps, steps)
        return np.where(self.steps[found] == steps, found + 1, 0)

    def paths(self, words: list[str]) -> list[bytes]:
        """Piece ids of each word as 32-bit numbers; none if it has characters outside the vocabulary."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(sizes.max())
        characters = np.array(words, f"U{width}").view(np.uint32).reshape(-1, width).T.astype(np.int64)
        best = np.full((width + 1, len(words)), NONE)
        begins, ids = np.zeros(best.shape, np.int8), np.zeros(best.shape, np.int32)
        best[0] = 0
        for at in range(width):
            going = np.flatnonzero((sizes > at) & (best[at] > NONE))
            beginning = np.zeros(len(going), np.int64)
            for stop in range(at, width):
                beginning = self.follow(beginning, characters[stop][going])
                known = np.flatnonzero(beginning)
                going, beginning = going[known], beginning[known]
                if not len(going):
                    break
                score = best[at][going] + self.scores[beginning]
                better = np.flatnonzero(score > best[stop + 1][going])
                word = going[better]
                best[stop + 1][word], begins[stop + 1][word] = score[better], at
                ids[stop + 1][word] = self.ids[beginning[better]]

        word, end = np.arange(len(words)), sizes
        word, end = word[best[end, word] > NONE], end[best[end, word] > NONE]
        used = np.zeros((len(words), width + 1), bool)
        while len(word):
            used[word, end] = True
            end = begins[end, word]
            word, end = word[end > 0], end[end > 0]
        flat, ends = ids.T[used].tobytes(), (4 * used.sum(axis=1).cumsum()).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]


class Encoder:
    """Best pieces within a text whose borders are fixed.

    No piece goes on after the start of a word (a space mark behind another
    character), so each word is encoded on its own, and only once.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.longest, self.unknown = vocabulary.longest, vocabulary.unknown_score
        self.first = trie({piece: score for piece, (_, score) in vocabulary.pieces.items()})
        self.piece_ids = {piece: i for piece, (i, _) in vocabulary.pieces.items()}
        self.byte_ids = vocabulary.byte_ids
        self.table = WordTable(vocabulary)
        self.words: dict[str, bytes] = {}
        self.long: list[str] = []

    def scores(self, text: str, start: int, border: int) -> tuple[list[int], list[int]]:
        """Best score of each position from ``start`` and where its last piece begins, always before ``border``."""
        size, longest, known = len(text), self.longest, self.piece_ids
        best, begins = [NONE] * (size + 1), [start] * (size + 1)
        best[start] = 0
        for at in range(start, border):
            here, stop, following = best[at], at, self.first
            if text[at] not in known:
                best[stop + 1], begins[stop + 1] = max((best[stop + 1], begins[stop + 1]), (here + self.unknown, at))
            for character in text[at : at + longest]:
                if character not in following:
                    break
                score, following = following[character]
                stop += 1
                if score is not None and here + score > best[stop]:
                    best[stop], begins[stop] = here + score, at
        return best, begins

    def path(self, text: str, start: int, end: int, border: int) -> list[int]:
        """Ids of the best pieces from ``start`` to ``end``, all beginning before ``border``."""
        begins, found = self.scores(text[:end], start, border)[1], []
        while end > start:
            piece = text[begins[end] : end]
            if (known := self.piece_ids.get(piece)) is not None:
                found.append(known)
            else:
                found.extend(self.byte_ids[b] for b in reversed(piece.encode("utf-8", "replace")))
            end = begins[end]
        return found[::-1]

    def learn(self, words: set[str]) -> None:
        """Know the pieces of these words, which may be of any length. Long ones are forgotten at the next call."""
        for word in self.long:
            self.words.pop(word, None)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        new = [word for word in words if word not in self.words]
        short = [word for word in new if len(word) <= SHORT_WORD]
        for start in range(0, len(short), WORDS_AT_ONCE):
            part = short[start : start + WORDS_AT_ONCE]
            self.words.update(zip(part, self.table.paths(part)))
        self.long = [word for word in new if len(word) > LONGEST_REMEMBERED]
        for word in new:
            if not self.words.get(word):
                self.words[word] = np.array(self.path(word, 0, len(word), len(word)), np.int32).tobytes()

    def texts(self, marked: list[str]) -> list[np.ndarray]:
        """Ids of texts with space marks."""
        split = [WORDS.findall(text) for text in marked]
        self.learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def transfer(self, text: str, size: int) -> np.ndarray:
        """Best scores of a chunk of ``size`` characters, followed in ``text`` by the next ones.

        Row i: the first i characters belong to a piece of the chunk before.
        Column j: the last piece takes j characters of the next chunk. Words
        between the first and last start of a word add the same to every entry
        and are left out.
        """
        width = self.longest
        out = np.full((width, width), NONE, np.int64)
        cuts = [m.start() for m in WORD_STARTS.finditer(text[:size])]
        first, tail = (cuts[0], cuts[-1]) if cuts else (size, size)
        if cuts:
            ends = self.scores(text[tail:], 0, size - tail)[0][size - tail :]
        for taken in range(min(width, first + 1)):
            if cuts:
                start = self.scores(text[:first], taken, first)[0][first]
                line = [start + e if e > NONE else NONE for e in ends] if start > NONE else []
            else:
                line = self.scores(text, taken, size)[0][size:]
            out[taken, : min(width, len(line))] = line[:width]
        return out

    def chunk(self, text: str, size: int, taken: int, over: int) -> list[int]:
        """Ids of the pieces that begin in a chunk, between known states at its borders."""
        cuts = [m.start() for m in WORD_STARTS.finditer(text[:size])]
        if not cuts:
            return self.path(text, taken, size + over, size)
        head = self.path(text[: cuts[0]], taken, cuts[0], cuts[0])
        tail = text[cuts[-1] :]
        return [*head, *self.texts([text[cuts[0] : cuts[-1]]])[0].tolist(), *self.path(
            tail, 0, size - cuts[-1] + over, size - cuts[-1])]


#: A word with the space marks before it, and the places where one starts behind another character.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORD_STARTS = re.compile(f"(?<=[^{SPACE}]){SPACE}")


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best scores over two neighbouring stretches of text. Associative."""
    return np.maximum((a[..., :, :, None] + b[..., None, :, :]).max(axis=-2), NONE)


def border_states(matrices: list[np.ndarray]) -> list[int]:
    """State of the best encoding at each border, the text's start and end included."""
    to_end = [matrices[-1][:, :1]]
    for matrix in reversed(matrices[:-1]):
        to_end.append(combine(matrix, to_end[-1]))
    states = [0]
    for matrix, rest in zip(matrices, [*reversed(to_end[:-1]), None]):
        states.append(0 if rest is None else int((matrix[states[-1]] + rest[:, 0]).argmax()))
    return states


def encode_pieces(
    docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """One row per row of ``docs``: id, ids, n_pieces, decodes (whether the ids decode to the text).

    A null text has null ids, an empty one none. As in SentencePiece, a text
    begins with an additional space mark. Characters outside the vocabulary are
    encoded as bytes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    texts = vocabulary.texts()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for part in batches:
            found = encoder.texts([marked(t) if t else "" for t in part["text"]])
            ids = [None if t is None else x for t, x in zip(part["text"], found)]
            right = [x is None or decoded(x, texts) == t for x, t in zip(ids, part["text"])]
            yield pd.DataFrame({"id": part["id"].array, "ids": ids, "decodes": right})

    short = map_slices(rows.filter(~long), encode, "id long, ids array<int>, decodes boolean", ROWS)
    giants = written(rows.filter(long).withColumn("row", F.monotonically_increasing_id()), "long-texts")
    whole = _encode_long(giants, vocabulary, chunk_chars).select(
        "id", "ids", decoder(vocabulary)("ids").eqNullSafe(F.col("text")).alias("decodes"))
    return short.unionByName(whole).select(F.col("id").alias(id_col), "ids", F.size("ids").alias("n_pieces"), "decodes")


def marked(text: str) -> str:
    return SPACE + text.replace(" ", SPACE)


def _encode_long(giants: DataFrame, vocabulary: Vocabulary, size: int) -> DataFrame:
    parts = giants.select("row", F.regexp_extract_all(
        F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)), F.lit(f"(?s).{{1,{size}}}"), F.lit(0)).alias("parts"))
    chunks = parts.select("row", F.posexplode(F.transform("parts", lambda part, i: F.struct(
        part.alias("own"), F.coalesce(F.substring(F.get("parts", i + 1), 1, vocabulary.longest - 1), F.lit("")).alias("next")))
    ).alias("part", "at")).select("row", "part", "at.own", "at.next")
    chunks = written(chunks.repartition("row", "part"), "chunks")

    def transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for b in batches:
            made = [encoder.transfer(own + following, len(own)).ravel() for own, following in zip(b["own"], b["next"])]
            yield pd.DataFrame({"row": b["row"], "part": b["part"], "matrix": made})

    def states(chunk_rows: pd.DataFrame) -> pd.DataFrame:
        chunk_rows = chunk_rows.sort_values("part")
        width = vocabulary.longest
        found = border_states([np.asarray(m).reshape(width, width) for m in chunk_rows["matrix"]])
        return pd.DataFrame({"row": chunk_rows["row"], "part": chunk_rows["part"], "taken": found[:-1], "over": found[1:]})

    def traced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for b in batches:
            made = [encoder.chunk(own + following, len(own), taken, over)
                    for own, following, taken, over in zip(b["own"], b["next"], b["taken"], b["over"])]
            yield pd.DataFrame({"row": b["row"], "part": b["part"], "ids": made})

    # One text has at most 2 GB, so its matrices fit in one task.
    borders = chunks.mapInPandas(transfers, "row long, part int, matrix array<long>").groupBy("row").applyInPandas(
        states, "row long, part int, taken int, over int")
    ids = chunks.join(borders, ["row", "part"]).mapInPandas(traced, "row long, part int, ids array<int>")
    whole = ids.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts")).select(
        "row", F.flatten("parts.ids").alias("ids"))
    return giants.join(whole, "row").select("id", "text", "ids")


def decoded(ids: np.ndarray, texts: dict[int, bytes]) -> str:
    return b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def decoder(vocabulary: Vocabulary) -> Callable:
    """A column function from piece ids to the text they stand for; null for null."""
    texts = vocabulary.texts()

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([None if x is None else decoded(x, texts) for x in ids], dtype=object)

    return decode


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The pieces of each document under the model in ``folder`` (by default, what TOKENIZER_DIR names)."""
    return encode_pieces(docs, load_vocabulary(model_path(folder)))


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """The piece ids of every document's whole text."""
    return encode_documents(table(spark, base, "documents"))
