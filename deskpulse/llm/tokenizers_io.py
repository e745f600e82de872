"""Tokenizer files: read where the job starts, sent to the tasks, loaded once per worker process."""

from __future__ import annotations

import os
import re
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from deskpulse.llm.pieces import IRREGULAR_SPACE, PieceCoder, kept_in_worker, split_words

# Distinct parts of texts remembered by a worker before it starts afresh.
MEMO_PARTS = 700_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """The bytes of a tokenizer file (a few megabytes) for every executor."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def json_tokenizer(content: bytes):
    """A ``tokenizers`` tokenizer from the bytes of its JSON file."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_buffer(content)


def json_coder(content: bytes, spaced: bool) -> PieceCoder:
    """A coder of words and marks over a JSON tokenizer, shared by the tasks of a worker process.

    ``spaced`` says that the tokenizer keeps white space, so its runs are coded with the text around them.
    """

    def build() -> PieceCoder:
        tokenizer = json_tokenizer(content)
        # Tokens that are found in a text before it is cut into words.
        whole = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]

        def encode(texts: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        return PieceCoder(encode, spaced=False, irregular="|".join([IRREGULAR_SPACE] * spaced + whole) or None,
                          limit=MEMO_PARTS, split=split_words)

    return kept_in_worker(("json", content, spaced), build)


def piece_model(content: bytes):
    """A ``sentencepiece`` processor from the bytes of its model file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=content)
