"""Token counts by greedy longest match, in one pass over each word.

A trie holds the vocabulary. Where no longer piece follows, a failure link leads to the
state that the remaining characters would have reached after the pieces found so far were
taken off, and says how many those were. So the number of pieces is known without building
any, and every byte is looked at once.

The vocabulary is a rank file: a token in base64 and its rank on each line. Words are split
at white space and start with a space, as the tokens that begin words do. A byte that no
token covers counts as a token of its own. Null and empty texts have none. Every row of the
table is kept, repeated ones too, and an empty table stays empty; a column with the name of the
counts is replaced.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Distinct words whose counts a task remembers; further words are counted each time.
REMEMBERED = 1 << 18


class LongestMatch:
    """Counts the pieces of a word that greedy longest match would take."""

    def __init__(self, tokens: list[bytes]):
        # States are numbered; the root is 0. An edge is state * 256 + byte.
        self.edges: dict[int, int] = {}
        ends, depth = {0: False}, {0: 0}
        for token in [*tokens, *(bytes([b]) for b in range(256))]:
            state = 0
            for byte in token:
                after = self.edges.setdefault(state << 8 | byte, len(ends))
                if after not in ends:
                    ends[after], depth[after] = False, depth[state] + 1
                state = after
            ends[state] = True
        # link: where to go on once `popped` pieces have been taken off the front.
        self.link, self.popped = [0] * len(ends), [0] * len(ends)
        children: dict[int, list[tuple[int, int]]] = {}
        for edge, state in self.edges.items():
            children.setdefault(edge >> 8, []).append((edge & 255, state))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, state in children.get(parent, ()):
                queue.append(state)
                if ends[state]:
                    self.link[state], self.popped[state] = 0, 1
                    continue
                back, taken = self.link[parent], self.popped[parent]
                while back << 8 | byte not in self.edges:
                    taken, back = taken + self.popped[back], self.link[back]
                self.link[state], self.popped[state] = self.edges[back << 8 | byte], taken

    def count(self, word: bytes) -> int:
        edges, link, popped = self.edges, self.link, self.popped
        state = pieces = 0
        for byte in word:
            while (after := edges.get(state << 8 | byte)) is None:
                pieces += popped[state]
                state = link[state]
            state = after
        while state:
            pieces += popped[state]
            state = link[state]
        return pieces


def read_vocabulary(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file, from any storage that Spark reads; about a megabyte."""
    return [base64.b64decode(row.value.split()[0]) for row in spark.read.text(path).collect() if row.value.strip()]


def with_token_counts(docs: DataFrame, vocabulary: list[bytes], text_col: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """Adds the number of tokens of each whole text. The vocabulary is sent to each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name_of_all = sha256(b"\n".join(map(base64.b64encode, vocabulary))).digest()

    @F.pandas_udf("long")
    def counts(texts: pd.Series) -> pd.Series:
        matcher, known = _matcher(name_of_all, shared)

        def tokens(text: str | None) -> int:
            total = 0
            for word in (text or "").encode().split():
                n = known.get(word)
                if n is None:
                    n = matcher.count(b" " + word)
                    if len(known) < REMEMBERED and len(word) < 64:
                        known[word] = n
                total += n
            return total

        return texts.map(tokens, na_action=None).astype("int64")

    return docs.withColumn(name, counts(F.col(text_col)))


_matchers: dict[bytes, tuple[LongestMatch, dict[bytes, int]]] = {}


def _matcher(key: bytes, shared) -> tuple[LongestMatch, dict[bytes, int]]:
    """The automaton and the words counted so far, built once for each Python worker.

    ``key`` is a hash of the whole vocabulary, as a worker may see several.
    """
    if key not in _matchers:
        _matchers.clear()
        _matchers[key] = LongestMatch(shared.value), {}
    return _matchers[key]


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the 50,000 byte-level tokens in the folder that TOKENIZER_DIR names."""
    return path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
