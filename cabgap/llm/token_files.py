"""Flat binary files of token ids (unsigned 16-bit, little-endian) in a shared folder.

Tasks write a file under a name of their own and move it into place when it is whole,
so a repeated or speculative task replaces a file with an equal one and readers never
see half of one. Any store that ``pyarrow.fs`` opens will do.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cabgap.llm.common import stored
from cabgap.llm.tokenizer import END_OF_TEXT_ID, default_folder, encoder

IDS = np.dtype("<u2")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A file that appears under ``name`` once it is written to the end."""
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/_part-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, f"{path}/{name}")


def write_documents(docs: DataFrame, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenises ``docs`` (doc_id, text) into one flat file per task, each document closed
    by the end-of-text id. Returns file, doc_no and doc_id in the order written."""
    tokenizer = tokenizer_dir or default_folder()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, name, number = encoder(tokenizer), f"tokens-{TaskContext.get().partitionId():06d}.bin", 0
        with new_file(folder, name) as out:
            for batch in batches:
                for text in batch.column(1):
                    out.write(np.array([*code.encode(text.as_py() or ""), END_OF_TEXT_ID], IDS).tobytes())
                n = batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * n, pa.string()), pa.array(range(number, number + n), pa.int64()),
                     batch.column(0).cast(pa.int64())], ["file", "doc_no", "doc_id"])
                number += n

    return stored(docs.select("doc_id", "text").mapInArrow(write, "file string, doc_no bigint, doc_id bigint"), "written")
