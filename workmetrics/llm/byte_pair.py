"""Byte-level BPE: whole text columns to token ids and back, by the rules of a tokenizer file.

Few words make up most of a corpus. Those are encoded once and compiled into a
minimal acyclic transducer: words share their endings as well as their
beginnings, and the outputs along a word's path add up to its number, which
leads to its token ids. Workers map the file into memory, so those of one
executor share a copy. All other words go through the merges themselves, many
at a time. Which words the transducer holds changes the speed, never the ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workmetrics.sources.sinks import materialize, scratch_path

#: Text that a worker splits into words at a time, and rows that it decodes at a time.
_PART_BYTES, _ROWS = 1 << 22, 100
_NEVER = np.iinfo(np.int64).max
#: First and last code points of letters and digits that tokenizers do not know as such yet: they came after Unicode 16.
_NEWER = [
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F), (0x209D, 0x209F),
    (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2), (0xA7F1, 0xA7F1),
    (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7), (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A),
    (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1), (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686),
    (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3), (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20),
    (0x18D80, 0x18DF2), (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE), (0x1E6E0, 0x1E6E2),
    (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF), (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E),
    (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
]
_NEW = "".join(f"{chr(a)}-{chr(b)}" for a, b in _NEWER)
_ENDINGS, _SPACES = "'s|'t|'re|'ve|'m|'ll|'d", r"\s+(?!\S)|\s+"
_WORDS = regex.compile(rf"{_ENDINGS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|{_SPACES}")
_WORDS_WITH_NEW = regex.compile(
    rf"{_ENDINGS}| ?[\p{{L}}--[{_NEW}]]+| ?[\p{{N}}--[{_NEW}]]+| ?(?:[^\s\p{{L}}\p{{N}}]|[{_NEW}])+|{_SPACES}", regex.V1
)


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of all runs, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


@dataclass(frozen=True)
class BytePairModel:
    """The tokens' bytes, the merges in order, and strings that always are a token of their own."""

    token_bytes: tuple[bytes, ...]
    merges: np.ndarray
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> BytePairModel:
        """Reads a tokenizer's JSON file. Raises ValueError where it asks for more than byte-level BPE."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
        level = split and split["type"] == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
        if spec["normalizer"] or model["type"] != "BPE" or not plain or not level:
            raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
        if any(t[k] for t in spec["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"added tokens that take in their surroundings: {path}")
        # Printable Latin-1 characters stand for their own byte, and the characters from 256 on for the other bytes in order.
        printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        vocabulary, added = model["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: bytes(byte_of[c] for c in t) for t, i in vocabulary.items() if t not in added} | {i: t.encode() for t, i in added.items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        merges = np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs], np.int64).reshape(-1, 3)
        made = np.full(max(names) + 1, -1)
        made[merges[:, 2]] = np.arange(len(merges))
        if (made[merges[:, :2]] >= np.arange(len(merges))[:, None]).any():
            raise ValueError(f"a merge uses a token that only a later merge makes: {path}")
        return cls(tuple(names.get(i, b"") for i in range(max(names) + 1)), merges, added)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        order = np.argsort(keys)
        return keys[order], order

    @cached_property
    def pieces(self) -> np.ndarray:
        """The tokens' bytes, by id."""
        return np.array([*self.token_bytes, None], object)[:-1]

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        ids = {t: i for i, t in enumerate(self.token_bytes) if len(t) == 1}
        return np.array([ids[bytes([b])] for b in range(256)], np.int64)

    def words(self, text: str, newer: bool = False) -> list[str]:
        """The stretches of a text that are encoded each on their own; ``newer`` where it may hold newer letters."""
        pieces = [text]
        if any(t in text for t in self.added):
            pieces = re.split("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")", text)
        found: list[str] = []
        for piece in pieces:
            if piece in self.added:
                found.append(piece)
            else:
                found += (_WORDS_WITH_NEW if newer else _WORDS).findall(piece)
        return found

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many words, given as their bytes in a row, and the number of ids of each.

        In every round each word merges its earliest pair in the order of merges,
        everywhere in the word from the left. Words without such a pair are done.
        """
        keys, ranks = self._pairs
        ids, word = self._byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        done_ids, done_words = [], []
        while len(ids):
            pair = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
            rank = np.append(np.where((keys[at] == pair) & (word[:-1] == word[1:]), ranks[at], _NEVER), _NEVER)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(ids)))
            best = np.repeat(np.minimum.reduceat(rank, first), size)
            over = best == _NEVER
            done_ids.append(ids[over])
            done_words.append(word[over])
            take = (rank == best) & ~over
            # Of pairs that overlap, as in a run of one letter, every second one is merged.
            place = np.arange(len(ids))
            start = np.maximum.accumulate(np.where(take & ~np.append(False, take[:-1]), place, 0))
            take &= (place - start) % 2 == 0
            ids[take] = self.merges[best[take], 2]
            keep = ~over & ~np.append(False, take[:-1])
            ids, word = ids[keep], word[keep]
        ids, word = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (done_ids, done_words))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))


def _bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string array, and where each string starts and how long it is."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return np.frombuffer(words.buffers()[2] or b"", np.uint8), ends[:-1], np.diff(ends)


class Lexicon:
    """A minimal acyclic transducer from words to token ids, held in one array of integers.

    A state's arcs lie together, ordered by their byte. An arc's output is the
    number of words that come before those beyond it, so the outputs along a path add up to
    the word's place in the sorted list, and that to its ids.
    """

    def __init__(self, data: np.ndarray):
        sizes, at, self._parts = data[:5], 5, []
        for n in sizes:
            self._parts.append(data[at : at + n])
            at += n

    @staticmethod
    def compile(words: list[bytes], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """From distinct words in byte order, their ids one after the other, and how many each has."""
        states: dict[tuple, int] = {}
        below: list[int] = []
        path: list[list] = [[0, []]]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                state = final, tuple(arcs)
                if state not in states:
                    states[state] = len(states)
                    below.append(final + sum(below[target] for _, target in arcs))
                path[-1][1].append((last[len(path) - 1], states[state]))

        for word in words:
            shared = len(os.path.commonprefix([last, word]))
            close(shared)
            path += [[0, []] for _ in word[shared:]]
            path[-1][0], last = 1, word
        close(0)
        states[path[0][0], tuple(path[0][1])] = root = len(states)
        labels, targets, outputs, finals = [], [], [], []
        for state, (final, arcs) in enumerate(states):
            finals.append(final)
            for label, target in arcs:
                labels.append(state << 8 | label)
                targets.append(target)
                outputs.append(final)
                final += below[target]
        arcs = np.array([labels, targets, outputs], np.int64).reshape(3, -1)
        parts = [arcs[0], arcs[1] << 32 | arcs[2], np.array([*finals, root], np.int64), np.append(0, np.cumsum(counts)), ids]
        return np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64)

    def numbers(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's place in the lexicon, or -1. All words take a step at a time."""
        labels, arcs, finals = self._parts[:3]
        state, number = np.full(len(starts), finals[-1]), np.zeros(len(starts), np.int64)
        going, step = np.flatnonzero(lengths), 0
        while len(going) and len(labels):
            label = state[going] << 8 | data[starts[going] + step]
            at = np.minimum(np.searchsorted(labels, label), len(labels) - 1)
            known = labels[at] == label
            number[going[~known]], state[going[~known]] = -1, -1
            going, arc = going[known], arcs[at[known]]
            state[going], number[going] = arc >> 32, number[going] + (arc & 0xFFFFFFFF)
            step += 1
            going = going[lengths[going] > step]
        return np.where((state >= 0) & (finals[state] == 1) & (state != finals[-1]), number, -1)

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words with these places, one after the other, and how many each has."""
        ends, ids = self._parts[3:]
        starts, lengths = ends[numbers], ends[numbers + 1] - ends[numbers]
        return ids[_ragged(starts, lengths)], lengths


def frequent_words(docs: DataFrame, model: BytePairModel, text_col: str = "text", most: int = 1 << 17) -> list[bytes]:
    """The words found most often in all texts, in byte order: at most ``most``, so the list fits the driver.

    Texts are cut at spaces and equal cuts are counted before any is split
    further. Words as frequent as the first one left out are left out too.
    """
    cuts = docs.select(F.explode(F.split(F.col(text_col).cast("string"), " ", -1)).alias("cut")).groupBy("cut").count()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, int] = {}
            for cut, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word in model.words(f" {cut}"):
                    found[word] = found.get(word, 0) + n
            yield pa.RecordBatch.from_arrays([pa.array([w.encode() for w in found], pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"])

    words = materialize(cuts.mapInArrow(split, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))
    level = F.floor(F.log2("n") * 16).cast("int").alias("level")
    least, total = 0, 0
    for row in words.groupBy(level).count().orderBy(F.desc("level")).collect():  # a few hundred levels at most
        total += row["count"]
        if total > most:
            least = row["level"] + 1
            break
    return sorted(bytes(r["word"]) for r in words.where(level >= least).select("word").collect())


@dataclass(frozen=True)
class BytePairCodec:
    """Encodes and decodes columns. ``lexicon`` names a file that Spark has handed to every executor."""

    spark: SparkSession
    model: BytePairModel
    lexicon: str

    def encode(self, text: Column) -> Column:
        """Token ids as little-endian unsigned 32-bit integers in a row. NULL is encoded as an empty text."""
        return self._encoded(text, checked=False)

    def round_trip(self, text: Column) -> Column:
        """A struct of the token ids (``ids``) and the text that they decode to (``text``), by one pass of the workers."""
        return self._encoded(text, checked=True)

    def _encoded(self, text: Column, checked: bool) -> Column:
        shared, name = self.spark.sparkContext.broadcast(self.model), self.lexicon

        @F.arrow_udf("struct<ids: binary, text: string>" if checked else "binary")
        def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
            for batch in texts:
                for part in _parts(batch):
                    packed = pa.array([ids.tobytes() for ids in _encode(part, shared.value, lexicon)], pa.binary())
                    yield pa.StructArray.from_arrays([packed, _decode(packed, shared.value.pieces)], ["ids", "text"]) if checked else packed

        return encoded(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """The text of packed token ids. Bytes that are not UTF-8 become replacement characters."""
        shared = self.spark.sparkContext.broadcast(self.model)

        @F.arrow_udf("string")
        def decoded(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in packed:
                for at in range(0, len(batch), _ROWS):
                    yield _decode(batch.slice(at, _ROWS), shared.value.pieces)

        return decoded(ids)


def _decode(packed: pa.Array, pieces: np.ndarray) -> pa.Array:
    return pa.array([b"".join(pieces[np.frombuffer(p or b"", "<u4")]).decode("utf-8", "replace") for p in packed.to_pylist()], pa.string())


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts in slices of about the same size, so that memory doesn't grow with the batch."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)) // _PART_BYTES
    starts = [0, *(np.flatnonzero(np.diff(sizes)) + 1)] if len(texts) else []
    for a, b in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(a, b - a)


def _encode(texts: pa.Array, model: BytePairModel, lexicon: Lexicon) -> list[np.ndarray]:
    newer = pc.match_substring_regex(texts, f"[{_NEW}]").to_pylist()
    split = [model.words(t or "", bool(n)) for t, n in zip(texts.to_pylist(), newer)]
    words = pa.array([w for found in split for w in found], pa.string()).dictionary_encode()
    kinds, occurrences = words.dictionary, words.indices.to_numpy()
    data, starts, lengths = _bytes(kinds)
    numbers = lexicon.numbers(data, starts, lengths)
    known, rest = np.flatnonzero(numbers >= 0), np.flatnonzero(numbers < 0)
    ids, counts = lexicon.ids(numbers[known])
    more, more_counts = model.merge(data[_ragged(starts[rest], lengths[rest])], lengths[rest])
    ids, length = np.concatenate([ids, more]).astype("<u4"), np.zeros(len(kinds), np.int64)
    length[known], length[rest] = counts, more_counts
    start = np.zeros(len(kinds), np.int64)
    order = np.concatenate([known, rest])
    start[order] = np.cumsum(length[order]) - length[order]
    found = ids[_ragged(start[occurrences], length[occurrences])]
    words_before = np.cumsum([0, *map(len, split)])
    ends = np.append(0, np.cumsum(length[occurrences]))[words_before]
    return [found[a:b] for a, b in zip(ends[:-1], ends[1:])]


def byte_pair_codec(docs: DataFrame, tokenizer_file: str, text_col: str = "text", lexicon_words: int = 1 << 17) -> BytePairCodec:
    """A codec for a tokenizer file, fast on texts like those of ``docs``.

    Empty and NULL texts have no tokens, very long ones are encoded whole, and
    an empty table gives a codec that merges every word.
    """
    spark, model = docs.sparkSession, BytePairModel.from_file(tokenizer_file)
    words = [w for w in frequent_words(docs, model, text_col, lexicon_words) if w.decode() not in model.added]
    ids, counts = model.merge(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))
    ids_of = dict(zip(words, np.split(ids, np.cumsum(counts)[:-1]))) | {t.encode(): np.array([i]) for t, i in model.added.items()}
    words = sorted(ids_of)
    compiled = Lexicon.compile(words, np.concatenate([ids_of[w] for w in words] or [ids]), np.array([len(ids_of[w]) for w in words], np.int64))
    path = scratch_path(spark, "lexicon") + ".npy"
    files, name = FileSystem.from_uri(path)
    files.create_dir(os.path.dirname(name), recursive=True)
    with files.open_output_stream(name) as out:
        np.save(out, compiled)
    spark.sparkContext.addFile(path)
    return BytePairCodec(spark, model, os.path.basename(path))
