"""A corpus as raw token ids on shared storage, with constant-time access by document key.

A shard is two files. ``*.ids`` holds the documents' ids in a row and nothing
else, little-endian, in two bytes each when the vocabulary allows and in four
otherwise; a trainer can map it into memory as it is. ``*.index`` is a numpy
archive that finds documents in it:

- ``starts``: where each document starts, in ids, and the end of the last one;
- ``level_0``, ``level_1``, ...: the bit arrays of a minimal perfect hash of the keys;
- ``fingerprints``, ``first``, ``copies``: for each hashed key 32 further hash
  bits, which tell keys that the shard lacks, its first document and the number
  of documents that have this key.

Shards follow each other in ascending key order.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.batches import text_bytes, text_slices
from feedlens.llm.files import open_file, open_new
from feedlens.llm.perfect_hash import PerfectHash, mix
from feedlens.llm.tokens import text_encoder, tokenizer_path
from feedlens.llm.workspace import Workspace

SHARDS = "path string, first_key long, last_key long, n_documents long, n_ids long, id_bytes int"
#: The key under which documents with a null id are stored.
NO_KEY = -(1 << 63)
_FINGERPRINT = 99


def _index_bytes(keys: np.ndarray, starts: np.ndarray) -> bytes:
    """The index file for documents with the sorted ``keys``."""
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    hashed = distinct.view(np.uint64)
    perfect = PerfectHash.build(hashed)
    order = np.argsort(perfect.numbers(hashed))
    out = io.BytesIO()
    np.savez(out, starts=starts, first=first[order].astype(np.uint32), copies=copies[order].astype(np.uint32),
             fingerprints=mix(hashed[order], _FINGERPRINT).astype(np.uint32),
             **{f"level_{i}": level for i, level in enumerate(perfect.levels)})
    return out.getvalue()


class Shard:
    """One shard, opened for reading."""

    def __init__(self, path: str, id_bytes: int):
        with open_file(f"{path}.index") as file, np.load(io.BytesIO(file.read())) as index:
            parts = dict(index)
        self.starts = parts["starts"]
        self._first, self._copies = parts["first"].astype(np.int64), parts["copies"].astype(np.int64)
        self._fingerprints = parts["fingerprints"]
        self._hash = PerfectHash([parts[f"level_{i}"] for i in range(len(parts) - 4)])
        self._ids, self._kind = open_file(f"{path}.ids"), np.dtype(f"<u{id_bytes}")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each key, its first document and how many documents have it (0 if none)."""
        hashed = keys.view(np.uint64)
        number = self._hash.numbers(hashed)
        known = (number >= 0) & (self._fingerprints[number] == mix(hashed, _FINGERPRINT).astype(np.uint32))
        return self._first[number], np.where(known, self._copies[number], 0)

    def ids(self, document: int) -> np.ndarray:
        start, end = (int(x) * self._kind.itemsize for x in self.starts[document:document + 2])
        return np.frombuffer(self._ids.read_at(end - start, start), self._kind)


def write_token_store(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None,
                      end_id: int = 1) -> DataFrame:
    """Encode every document (``doc_id``, ``text``) and write the shards in ascending ``doc_id`` order.

    Returns a row per shard: its ``path`` without suffix, first and last key,
    and counts. Every document ends with ``end_id``, so a null or empty text
    is that id alone. Null ids come first, under the key ``NO_KEY``. Rows that
    share an id are all kept, in the order of their texts. No rows make no shards.
    """
    space = Workspace(docs.sparkSession, "token-store")
    folder = space.folder("shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, lengths, path = text_encoder(tokenizer_path(tokenizer, tokenizer_dir)), [], [], None
        kind = np.dtype("<u2" if encoder.vocabulary_size <= 1 << 16 else "<u4")
        end = end_id.to_bytes(4, "little")
        for part in text_slices(batches):
            if path is None:
                path, out = open_new(folder, ".ids")
            ids = [x + end for x in encoder.encode(text_bytes(part))]
            keys += [NO_KEY if key is None else key for key in part.column("doc_id").to_pylist()]
            lengths += [len(x) // 4 for x in ids]
            out.write(np.frombuffer(b"".join(ids), "<u4").astype(kind).tobytes())
        if path is None:
            return
        out.close()
        path, starts = path.removesuffix(".ids"), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        _write_next_to(path, _index_bytes(np.array(keys, np.int64), starts))
        row = [path, keys[0], keys[-1], len(keys), int(starts[-1]), kind.itemsize]
        yield pa.RecordBatch.from_pydict({c.split()[0]: [x] for c, x in zip(SHARDS.split(", "), row)},
                                         schema=_arrow_schema(SHARDS))

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    return space.save(ordered.mapInArrow(write, SHARDS), "manifest")


def _write_next_to(path: str, index: bytes) -> None:
    from pyarrow import fs

    system, local = fs.FileSystem.from_uri(f"{path}.index")
    with system.open_output_stream(local) as out:
        out.write(index)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


FOUND = "doc_id long, start long, n_tokens long, ids_crc32 long"


def look_up(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """Read the documents whose key is in ``keys`` (``doc_id``) from the shards' files.

    Returns for every stored document with such a key: ``doc_id``, ``start``
    (ids of all documents before it in the whole store), ``n_tokens`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers). Keys
    that the store lacks give no row, keys asked for repeatedly count once. The
    driver holds one line per shard.
    """
    manifest = sorted(shards.collect(), key=lambda shard: shard["first_key"])
    last_keys = np.array([shard["last_key"] for shard in manifest], np.int64)
    before = np.concatenate([[0], np.cumsum([shard["n_ids"] for shard in manifest], dtype=np.int64)])
    files = [(shard["path"], shard["id_bytes"]) for shard in manifest]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = -1, None
        for batch in batches:
            wanted = batch.column("doc_id").fill_null(NO_KEY).to_numpy()
            in_shard = np.searchsorted(last_keys, wanted)
            for number in np.unique(in_shard[in_shard < len(files)]).tolist():
                if number != current:
                    current, shard = number, Shard(*files[number])
                keys = wanted[in_shard == number]
                rows = []
                for key, first, copies in zip(keys.tolist(), *(x.tolist() for x in shard.find(keys))):
                    for document in range(first, first + copies):
                        ids = shard.ids(document)
                        rows.append((None if key == NO_KEY else key, int(before[number] + shard.starts[document]),
                                     len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     schema=_arrow_schema(FOUND))

    distinct = keys.select(F.col("doc_id").cast("long")).distinct()
    return distinct.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(read, FOUND)
