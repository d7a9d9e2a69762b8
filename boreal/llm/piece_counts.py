"""Word-piece counts by a linear longest-match automaton.

Greedy word-piece tokenization takes the longest vocabulary entry at each step. The automaton is
the vocabulary's trie with a failure link per node: when the next character does not continue a
node's string, the link leads to the node of what is left after the longest entries at its start
are taken off, and the node stores how many those are. One pass over a word's characters adds up
these numbers, so the count comes without building any piece and without stepping back.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import lru_cache

import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from .texts import Memo, map_texts, read_table

WORD_START = "▁"  # the mark that the vocabulary puts before a word's first piece


class PieceCounter:
    """Counts greedy pieces. A character that is no entry of ``pieces`` costs as many pieces as
    its UTF-8 form has bytes, as with byte fallback."""

    def __init__(self, pieces: Iterable[str]):
        entries = {p for p in pieces if p}
        self.next: list[dict[str, int]] = [{}]
        cost = [0]
        for piece in [*entries, *{c for p in entries for c in p} - entries]:
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    cost.append(0)
                node = self.next[node][c]
            cost[node] = 1 if piece in entries else len(piece.encode())
        self.link, self.taken = [0] * len(cost), [0] * len(cost)
        queue = [0]
        for node in queue:  # breadth first: links of shorter strings are known
            for c, child in self.next[node].items():
                queue.append(child)
                if cost[child]:
                    self.taken[child] = cost[child]
                    continue
                at, taken = self.link[node], self.taken[node]
                while c not in self.next[at]:
                    taken += self.taken[at]
                    at = self.link[at]
                self.link[child], self.taken[child] = self.next[at][c], taken

    def count(self, word: str) -> int:
        following, link, taken = self.next, self.link, self.taken
        node = total = 0
        for c in word:
            while c not in following[node]:
                if node == 0:
                    total += len(c.encode())
                    break
                total += taken[node]
                node = link[node]
            else:
                node = following[node][c]
        while node:
            total += taken[node]
            node = link[node]
        return total


@lru_cache(maxsize=2)
def counter(model_file: bytes) -> PieceCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    return PieceCounter(model.id_to_piece(i) for i in range(model.get_piece_size())
                        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def count_pieces(docs: DataFrame, model_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_pieces) for every row. Words are runs without ASCII white space. A null
    or blank text has no words and no pieces; repeated rows are counted each."""
    def start():
        pieces = counter(model_file)
        of = Memo(lambda word: pieces.count(WORD_START + word.decode()))

        def counts(text: str) -> tuple[int, int]:
            words = text.encode().split()
            return len(words), sum(map(of.__getitem__, words))
        return counts
    return map_texts(docs, id_col, text_col, start, {"n_words": "long", "n_pieces": "long"})


def document_piece_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and word pieces per document, for planning how many tokens a corpus holds."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return count_pieces(read_table(spark, folder, "documents"), f.read())
