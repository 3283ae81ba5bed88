"""Token counts of whole texts, without the tokens."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnwise.llm.tables import slices

BATCH_BYTES = 1 << 20
# Characters of remembered words before a worker starts afresh.
HELD_CHARS = 16_000_000
# Byte-level tokenizers always cut at white space that stands alone between other characters.
_RUN = re.compile(r"\s\s")
_ALONE = re.compile(r"(?<!\s) (?!\s)")


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Bytes and tokens of every text: the id column, n_bytes, n_tokens.

    Counts equal those of the ``tokenizers`` library for the given .json file, without
    added special tokens, truncation or padding. Only lengths leave the workers. Texts
    are encoded in batches of about equal size in bytes. They are cut at white space
    that no token reaches across, so a long text needs no more memory than its parts,
    and a part that a worker has met before is not encoded again. Null counts as
    empty; repeated rows are counted each.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = json.load(file)
    definition["truncation"] = definition["padding"] = None
    pre = definition.get("pre_tokenizer") or {}
    cut = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space") and not definition.get("normalizer")
    cut = cut and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in definition["added_tokens"])
    shared = docs.sparkSession.sparkContext.broadcast(json.dumps(definition))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value, cut)
        for batch in batches:
            for part in slices(batch, text_column, BATCH_BYTES):
                texts = part.column(1)
                sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                counts = pa.array(counter.count([t or "" for t in texts.to_pylist()]), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), sizes, counts], names=[id_column, "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(count, f"`{id_column}` {kind}, n_bytes bigint, n_tokens bigint")


class TokenCounter:
    """Counts tokens of texts; ``cut`` allows cutting them at single white space."""

    def __init__(self, definition: str, cut: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.parts = safe_parts if cut else lambda text: ["\0" + text]
        self.known: dict[str, int] = {}
        self.held = 0

    def count(self, texts: list[str]) -> list[int]:
        if self.held > HELD_CHARS:
            self.known, self.held = {}, 0
        parts = [self.parts(text) for text in texts]
        new = list(set().union(*parts).difference(self.known))
        for part, encoding in zip(new, self.tokenizer.encode_batch_fast([_written(p) for p in new], add_special_tokens=False)):
            self.known[part] = len(encoding)
        self.held += sum(map(len, new))
        return [sum(map(self.known.__getitem__, p)) for p in parts]


@lru_cache(maxsize=2)
def _counter(definition: str, cut: bool) -> TokenCounter:
    """One counter for each worker process, so that what it remembers serves later tasks."""
    return TokenCounter(definition, cut)


def safe_parts(text: str) -> list[str]:
    """Parts of a text whose tokens together are those of the whole.

    A part that followed a space has lost it; any other starts with a mark (a line feed
    or, at the start of the text, a null character before the part).
    """
    if "\0" in text:
        return ["\0" + text]
    if _RUN.search(text) or text[:1].isspace() or text[-1:].isspace():
        return _ALONE.split("\0" + text)
    return ("\0" + text.replace("\n", " \n")).split(" ")


def _written(part: str) -> str:
    return part[1:] if part[:1] == "\0" else part if part[:1] == "\n" else " " + part
