"""Byte-pair encoding through a lexicon of frequent words.

The frequent words of the corpus and their token ids are compiled into a minimal
acyclic transducer: words with equal endings share states, and the number of
words that a state leads to turns a path into the word's number, which finds its
ids.  Its arrays are one file, which Spark brings to each executor once and all
of its workers map into memory.  Words that the lexicon lacks are merged by the
vocabulary's rules, so every text is encoded exactly as the tokenizer does.
"""

from __future__ import annotations

import atexit
import functools
import heapq
import json
import mmap
import os
import re
import shutil
import tempfile
import unicodedata
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autolien.llm.common import by_batch, byte_characters, most_frequent, shipped_file, sliced, texts
from autolien.session import discard, work_dir

#: The Unicode white space by which the vocabulary's splitting goes.
BLANK = "\t\n\x0b\x0c\r \x85\xa0  -     　"
WORDS_KEPT = 500_000
HEAD = 4096
LONGEST = 64  # characters of what may stand in the lexicon
SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"


class Transducer:
    """Minimal acyclic automaton over bytes that numbers the words it holds."""

    def __init__(self, path: str):
        """Map a file of ``saved()``; its pages are shared by all that map it."""
        with open(path, "rb") as f:
            self.file = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        view, arrays = memoryview(self.file), json.loads(self.file[:HEAD])
        self.label = HEAD + arrays["label"][2]
        self.first, self.target, self.skip, self.final, self.at, self.ids = (
            view[HEAD + at:HEAD + at + size].cast(kind)
            for kind, size, at in (arrays[k] for k in ("first", "target", "skip", "final", "at", "ids")))

    @staticmethod
    def compiled(entries: Iterable[tuple[bytes, list[int]]]) -> dict[str, np.ndarray]:
        """The arrays for sorted, distinct words.  A state is registered by its
        arcs once no further word can change it, so equal endings are one state."""
        register: dict[tuple, int] = {}
        arcs_of, words_of = [], []  # of registered states

        def settle(node: list) -> int:
            key = (node[0], tuple(node[1]))
            if key not in register:
                register[key] = len(arcs_of)
                arcs_of.append(key)
                words_of.append(key[0] + sum(words_of[t] for _, t in key[1]))
            return register[key]

        path, before, outputs = [[False, []]], b"", []
        for word, ids in entries:
            shared = len(os.path.commonprefix((before, word)))
            while len(path) > shared + 1:
                done = settle(path.pop())
                path[-1][1].append((before[len(path) - 1], done))
            path.extend([False, []] for _ in word[shared:])
            path[-1][0] = True
            outputs.append(ids)
            before = word
        while len(path) > 1:
            done = settle(path.pop())
            path[-1][1].append((before[len(path) - 1], done))
        settle(path[0])  # the last state is the start

        first = np.cumsum([0, *(len(a) for _, a in arcs_of)])
        label, target, skip = [], [], []
        for final, arcs in arcs_of:
            passed = int(final)
            for byte, to in arcs:
                label.append(byte)
                target.append(to)
                skip.append(passed)  # words numbered before those behind this arc
                passed += words_of[to]
        return {"first": first.astype(np.int32), "label": np.array(label, np.uint8), "target": np.array(target, np.int32),
                "skip": np.array(skip, np.int32), "final": np.array([f for f, _ in arcs_of], np.uint8),
                "at": np.cumsum([0, *map(len, outputs)]).astype(np.int32),
                "ids": np.array([i for o in outputs for i in o], np.int32)}

    def get(self, word: bytes) -> list[int] | None:
        state, number = len(self.final) - 1, 0
        for i in range(len(word)):
            arc = self.file.find(word[i:i + 1], self.label + self.first[state], self.label + self.first[state + 1])
            if arc < 0:
                return None
            number += self.skip[arc - self.label]
            state = self.target[arc - self.label]
        return self.ids[self.at[number]:self.at[number + 1]].tolist() if self.final[state] else None


def saved(arrays: dict[str, np.ndarray], path: str) -> None:
    """One file: a line that lists the arrays, then their bytes, each aligned."""
    head, at = {}, 0
    for name, a in arrays.items():
        head[name] = [a.dtype.char, a.nbytes, at]
        at += a.nbytes + -a.nbytes % 8
    with open(path, "wb") as f:
        f.write(json.dumps(head).encode().ljust(HEAD))
        for a in arrays.values():
            f.write(a.tobytes() + bytes(-a.nbytes % 8))


class Vocabulary:
    """The merges, normalisation and special tokens of a word vocabulary file."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        self.ids = spec["model"]["vocab"]
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(spec["model"]["merges"])}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.name = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split.replace(r"\s", BLANK))
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.char = byte_characters()

    @functools.cached_property
    def fast(self) -> tuple:
        """A faster library with the same merges, which sees the end of a word as a
        NUL, and the token id of each of its ranks.  Bytes come first there, then
        each of them as the last of a word, then the merges in their order."""
        import tiktoken
        byte = {c: b for b, c in self.char.items()}

        def seen(token: str) -> bytes:
            last = bool(self.end) and token.endswith(self.end)
            return bytes(map(byte.__getitem__, token[:len(token) - len(self.end) * last])) + bytes(last)

        names = [*self.char.values(), *(c + self.end for c in self.char.values()), *(a + b for a, b in self.rank)]
        ids = {seen(n): self.ids[n] for n in reversed(names)}  # of equal ones, the first
        order = {t: i for i, t in enumerate(dict.fromkeys([b"\0", *map(seen, names)]))}
        return (tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=order, special_tokens={}).encode_ordinary,
                [ids.get(t) for t in order])

    def merged(self, word: str) -> list[int]:
        """Token ids of one word, the pair of the lowest rank merged first, the
        leftmost of equals."""
        if len(word) > 200 or "\0" in word or not self.end:
            part = [self.char[b] for b in word.encode()]
            part[-1] += self.end
            return [self.ids[p] for p in self.merged_by_heap(part)]
        encode, ids = self.fast
        return [ids[i] for i in encode(word + "\0")]

    def merged_by_heap(self, part: list[str]) -> list[str]:
        """The merges of any word, in time that hardly exceeds its length."""
        after, prior = [*range(1, len(part)), -1], [*range(-1, len(part) - 1)]
        pairs = [(self.rank[p], i, *p) for i, p in enumerate(zip(part, part[1:])) if p in self.rank]
        heapq.heapify(pairs)
        while pairs:
            _, i, left, right = heapq.heappop(pairs)
            j = after[i]
            if part[i] != left or j < 0 or part[j] != right:
                continue  # one of the two has been merged meanwhile
            part[i], part[j], after[i] = left + right, "", after[j]
            if after[j] >= 0:
                prior[after[j]] = i
            for a, b in ((prior[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (part[a], part[b]) in self.rank:
                    heapq.heappush(pairs, (self.rank[part[a], part[b]], a, part[a], part[b]))
        return [p for p in part if p]

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, as the merges see them."""
        text = unicodedata.normalize("NFC", text)
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return self.split.findall(text)


class Encoder(dict):
    """Text between blanks -> (ids as bytes, their tokens joined by spaces)."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Transducer | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.word_ids = functools.lru_cache(WORDS_KEPT // 2)(self.looked_up)

    def looked_up(self, word: str) -> list[int]:
        return (self.lexicon and self.lexicon.get(word.encode())) or self.vocabulary.merged(word)

    def __missing__(self, chunk: str) -> tuple[bytes, str]:
        ids: list[int] = []
        for word in self.vocabulary.words(chunk):
            ids += self.word_ids(word)
        found = self.result(ids)
        if len(chunk) <= 64:
            self[chunk] = found
        return found

    def result(self, ids: list[int]) -> tuple[bytes, str]:
        return array("I", ids).tobytes(), " ".join(map(self.vocabulary.name.__getitem__, ids))

    def encoded(self, text: str) -> tuple[bytes, str]:
        if len(self) > WORDS_KEPT:
            self.clear()
        found = []
        for part in self.vocabulary.at_special.split(text) if "<|" in text else [text]:
            if part in self.vocabulary.special:
                found.append(self.result([self.vocabulary.special[part]]))
            elif any(c in part for c in "\x1c\x1d\x1e\x1f"):  # blank to str.split() alone
                found += map(self.__getitem__, re.split(f"[{BLANK}]+", part))
            else:
                found += map(self.__getitem__, part.split())
        return b"".join([f[0] for f in found]), " ".join([f[1] for f in found if f[1]])


@functools.lru_cache(1)
def encoder(vocabulary: bytes, lexicon: str) -> Encoder:
    return Encoder(Vocabulary(vocabulary), Transducer(lexicon))


def frequent_words(docs: DataFrame, vocabulary: Vocabulary, size: int) -> list[str]:
    """Up to ``size`` of the most frequent words of all texts, and what they consist of."""
    # What stands between spaces is counted, which is cheap, and split like any text.
    # Words that occur once, and texts without spaces, have no use in a lexicon.
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "frequent-words")
    (docs.select(F.explode(F.split("text", " ")).alias("word")).where(F.length("word") <= LONGEST)
     .groupBy("word").agg(F.count("*").alias("n")).where("n > 1").write.parquet(path))
    found = most_frequent(spark.read.parquet(path), size).select("word").collect()
    discard(spark, path)
    return sorted({w for (row,) in found for w in vocabulary.words(row)}, key=str.encode)


def encode_words(docs: DataFrame, vocabulary_path: str, lexicon_size: int = 50_000) -> DataFrame:
    """``docs(doc_id, text)`` -> token ids (little-endian unsigned 32-bit) and
    the decoded text.  One row per input row; a null or empty text has no ids.

    ``lexicon_size`` bounds the words that are compiled on the driver."""
    spark = docs.sparkSession
    data = shipped_file(spark, vocabulary_path)
    vocabulary = Vocabulary(data.value)
    words = frequent_words(docs, vocabulary, lexicon_size)
    arrays = Transducer.compiled((w.encode(), vocabulary.merged(w)) for w in words)
    folder = tempfile.mkdtemp()  # Spark serves the file from here while the session lasts
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    saved(arrays, os.path.join(folder, name))
    spark.sparkContext.addFile(os.path.join(folder, name))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(data.value, SparkFiles.get(name)).encoded
        for batch in sliced(batches):
            found = [encode(t) for t in texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([len(i) // 4 for i, _ in found], pa.int64()),
                 pa.array([i for i, _ in found], pa.binary()), pa.array([t for _, t in found], pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return by_batch(docs, ["doc_id", "text"], SCHEMA, rows)
