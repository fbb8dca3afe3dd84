"""Token counts of texts under a given tokenizer, without keeping the tokens."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentencepiece writes a space as this character, so it counts as one.
_SPACE_MARK = "▁"
_SAFE_CUT = re.compile(f"(?<=[^ {_SPACE_MARK}]) (?=[^ {_SPACE_MARK}])")


def cut_at_safe_spaces(text: str) -> list[str]:
    """Cut a text at its single spaces, where no token can reach across.

    Runs of spaces stay whole, because tokenizers have tokens for them.
    """
    if "  " in text or _SPACE_MARK in text or text[:1] == " " or text[-1:] == " ":
        return _SAFE_CUT.split(text)
    return text.split(" ")


def piece_lengths(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function from text pieces to their token counts.

    ``kind`` is ``model`` for a sentencepiece file and ``json`` for a tokenizers
    file.  No begin, end or other special token is added.
    """
    if kind == "model":
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda pieces: [len(ids) for ids in processor.encode(pieces, num_threads=1)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda pieces: [len(e.ids) for e in tokenizer.encode_batch(pieces, add_special_tokens=False)]


def by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Group texts, in order, into batches of about ``limit`` characters."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", output_col: str = "n_tokens",
                 batch_chars: int = 4_000_000, known_pieces: int = 300_000) -> DataFrame:
    """Add the number of tokens of each whole text as ``output_col``.

    Texts are cut at safe spaces, so a text of any length is encoded piece by
    piece, and a piece that returns is not encoded again: each Python worker
    remembers up to ``known_pieces`` counts.  Only counts leave the workers.

    Null and empty texts have 0 tokens.  A column that is already named
    ``output_col`` is replaced; all other columns and repeated rows stay.
    ``tokenizer_file`` is read once, by the driver, and must end in ``.model``
    (sentencepiece) or ``.json`` (tokenizers).
    """
    kind = tokenizer_file.rpartition(".")[2]
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    # A tokens file keeps the space with the word that follows it; sentencepiece adds one to each piece itself.
    lead = "" if kind == "model" else " "

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths, known = piece_lengths(model, kind), {}
        for series in batches:
            counts = []
            for texts in by_bytes(series.fillna(""), batch_chars):
                cut = [cut_at_safe_spaces(text) for text in texts]
                if lead:
                    cut = [[pieces[0], *(lead + piece for piece in pieces[1:])] for pieces in cut]
                new = list({piece for pieces in cut for piece in pieces if piece not in known})
                known.update(zip(new, lengths(new)))
                counts += [sum(map(known.__getitem__, pieces)) for pieces in cut]
                if len(known) > known_pieces:
                    known.clear()
            yield pd.Series(counts, dtype="int64")

    return docs.withColumn(output_col, n_tokens(F.col(text_col)))
