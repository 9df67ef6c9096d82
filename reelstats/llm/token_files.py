"""Token ids in flat binary files that training code can map into memory.

A folder holds, for each part, ``NAME.tokens`` (ids as little-endian unsigned
integers, 2 or 4 bytes each), ``NAME.offsets`` (64-bit: where each document
starts in the part, and the end) and ``NAME.documents`` (64-bit document ids),
and an ``index.json`` that lists the parts in order, each with the number of
tokens before it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.encoding import encoder, id_type, tokenizer_text

# Stands for a missing document id.
NO_ID = -(1 << 63)
# Tokens that a task holds while it reads.
_READ_TOKENS = 4_000_000
_PART = "name string, first_id long, documents long, tokens long"


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; without a scheme it is a local one."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every text, end it with ``end_id`` and write all in ascending
    order of doc_id.

    ``folder`` must be one that all executors and the driver reach. A task that
    runs again writes new files; only those of the task that counted are in the
    index. Null and empty texts are just the end id, rows that repeat an id stand
    side by side, rows without one come first.
    """
    text = tokenizer_text(docs.sparkSession, tokenizer)
    store(folder)[0].create_dir(store(folder)[1], recursive=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, (files, path) = encoder(text.value), store(folder)
        end, name = tokens.one(end_id), f"part-{uuid.uuid4().hex}"
        ids, sizes = [], []
        with files.open_output_stream(f"{path}/{name}.tokens") as out:
            for batch in batches:
                for doc_id, words in zip(batch["doc_id"], batch["text"], strict=True):
                    data = tokens.encode(words) + end
                    out.write(data)
                    ids.append(NO_ID if pd.isna(doc_id) else int(doc_id))
                    sizes.append(len(data) // tokens.type.itemsize)
        for kind, values in (("offsets", [0, *accumulate(sizes)]), ("documents", ids)):
            with files.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(np.array(values, "<i8").tobytes())
        if ids:
            yield pd.DataFrame({"name": [name], "first_id": ids[0], "documents": len(ids), "tokens": sum(sizes)})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(ordered.mapInPandas(run, _PART).collect(), key=lambda x: x["first_id"])
    before = [0, *accumulate(x["tokens"] for x in parts)]
    index = {"type": id_type(text.value).str,
             "parts": [x.asDict() | {"start": n} for x, n in zip(parts, before, strict=False)]}
    files, path = store(folder)
    with files.open_output_stream(f"{path}/index.json") as out:
        out.write(json.dumps(index).encode())


def read_index(folder: str) -> dict:
    files, path = store(folder)
    with files.open_input_stream(f"{path}/index.json") as file:
        return json.loads(file.read())


def mapped(files: fs.FileSystem, path: str, kind: np.dtype) -> np.ndarray:
    """A file's numbers: mapped into memory if it is local, else read."""
    if files.get_file_info(path).size == 0:
        return np.empty(0, kind)
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts all
    tokens before it and ``ids`` are little-endian 32-bit numbers."""
    index = read_index(folder)
    kind = np.dtype(index["type"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = store(folder)
        for name, start in (x for batch in batches for x in zip(batch["name"], batch["start"], strict=True)):
            tokens, offsets, ids = (mapped(files, f"{path}/{name}.{x}", np.dtype(t)) for x, t in (
                ("tokens", kind), ("offsets", "<i8"), ("documents", "<i8")))
            low = 0
            while low < len(ids):
                high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + _READ_TOKENS)) - 1)
                high = min(high, len(ids))
                yield pd.DataFrame({
                    "doc_id": pd.array([None if x == NO_ID else x for x in ids[low:high].tolist()], "Int64"),
                    "start": offsets[low:high] + start, "n_tokens": np.diff(offsets[low:high + 1]),
                    "ids": [tokens[a:b].astype("<u4").tobytes() for a, b in zip(offsets[low:high], offsets[low + 1:high + 1], strict=True)]})
                low = high

    parts = [(x["name"], x["start"]) for x in index["parts"]]
    rows = spark.createDataFrame(parts, "name string, start long").repartition(max(1, len(parts)))
    return rows.mapInPandas(run, "doc_id long, start long, n_tokens long, ids binary")
