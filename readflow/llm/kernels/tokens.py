"""Encoding a batch of texts, and cutting or attributing its tokens."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from readflow.kernels.batches import KernelOutput
from readflow.kernels.spans import ragged_range
from readflow.llm.kernels.arrays import (
    to_binary_column,
    to_byte_buffer,
    counts_to_offsets,
    concat_ranges,
    run_offsets,
)

_CHUNK_CACHE_SIZE = 1 << 20
_CHUNKS_PER_CALL = 256
_BYTES_PER_CALL = 1 << 18


class Encoder:
    """A tokenizer of the ``tokenizers`` library, made from the text of its JSON file. No special tokens are added.

    A byte-level BPE never merges across a space that follows a visible character. With such a tokenizer the texts
    are cut into *chunks* there, and a task encodes each different chunk once. That gives the ids of the whole texts
    several times faster. Any other tokenizer is given the texts as they are.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's offset among them."""
        self._load()
        if self._token_bytes is None:
            return self._encoded(texts)
        data, text_offsets = to_byte_buffer(texts)
        is_cut = _safe_split_mask(data)
        is_cut[text_offsets] = True
        cuts = np.flatnonzero(is_cut)
        codes = self._codes(to_binary_column(data, cuts))
        ids = pa.LargeListArray.from_arrays(self._offsets, self._ids).take(codes)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(cuts, text_offsets)],
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Where each token starts and ends, in code points from the start of the first text."""
        self._load()
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            spans = np.array(
                [span for encoding in encodings for span in encoding.offsets], np.int64
            ).reshape(-1, 2)
            return tuple(
                spans.T
                + np.repeat(
                    _char_offsets(texts)[:-1], [len(encoding) for encoding in encodings]
                )
            )
        edges = counts_to_offsets(self._token_bytes[self.ids(texts)[0]])
        chars_begun = np.cumsum(
            (to_byte_buffer(texts)[0] & 0xC0) != 0x80, dtype=np.int32
        )
        return chars_begun[edges[:-1]] - 1, chars_begun[edges[1:] - 1]

    def _load(self) -> None:
        if self._tokenizer is None:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # a task has one core
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._token_bytes = _token_bytes(json.loads(self._definition))
            self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _codes(self, chunks: pa.Array) -> pa.Array:
        """The chunks' places among the remembered ones, after encoding those that are new."""
        if len(self._chunks) > _CHUNK_CACHE_SIZE:
            self._forget()
        n_known = len(self._chunks)
        coded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        data, offsets = to_byte_buffer(coded.dictionary[n_known:])
        # New chunks are encoded many to a string; the bytes of the tokens show where each chunk's own tokens end.
        apart = ~_safe_split_mask(data)[offsets] | (
            np.arange(len(offsets)) % _CHUNKS_PER_CALL == 0
        )
        ids, _ = self._encoded(
            to_binary_column(data, offsets[apart]).cast(pa.large_string())
        )
        ends = np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets[1:], "right")
        self._chunks, self._offsets = coded.dictionary, np.append(
            self._offsets, len(self._ids) + ends
        )
        self._ids = np.append(self._ids, ids)
        return coded.indices[n_known:]

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [np.zeros(0, np.uint32)]
        counts = []
        calls = run_offsets(to_byte_buffer(texts)[1][:-1] // _BYTES_PER_CALL)
        for start, end in zip(calls, calls[1:]):
            some = texts[start:end].fill_null("").to_pylist()
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    some, add_special_tokens=False
                )
            ]
            parts.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            counts += map(len, ids)
        return np.concatenate(parts), counts_to_offsets(np.array(counts, np.int64))


def _token_bytes(definition: dict) -> np.ndarray | None:
    """By id, the bytes of text that a token stands for; None unless the tokenizer is a plain byte-level BPE."""
    model = definition["model"]
    splitter = definition["pre_tokenizer"] or {}
    added = definition["added_tokens"]
    alterations = [
        *(definition.get(name) for name in ("normalizer", "truncation", "padding")),
        *(
            model.get(name)
            for name in (
                "dropout",
                "unk_token",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added
        ),
        splitter.get("add_prefix_space") or not splitter.get("use_regex"),
    ]
    if (
        model.get("type") != "BPE"
        or splitter.get("type") != "ByteLevel"
        or any(alterations)
    ):
        return None
    sizes = {number: len(token) for token, number in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """For each offset, whether it has a space after a character from ! to ~ or from U+00C0 to U+07FF."""
    ends_visible = (data > 0x20) & (data < 0x7F)
    ends_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = ends_visible[:-1] & (data[1:] == 0x20)
    return is_cut


def _char_offsets(texts: pa.Array) -> np.ndarray:
    return counts_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())


def cut_pieces(
    batch: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> KernelOutput:
    """Each text's ids and then ``end_id``, in pieces of ``capacity`` ids of which only the first may be shorter."""
    ids, offsets = encoder.ids(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    sizes = np.diff(offsets) + 1
    row, piece = ragged_range(-(-sizes // capacity))
    end = (sizes[row] - 1) % capacity + 1 + piece * capacity
    length = np.minimum(end, capacity)
    yield row, {
        "piece": piece,
        "start": end - length,
        "length": length,
        "ids": to_binary_column(ids, counts_to_offsets(length)),
    }


def attribute(batch: pa.RecordBatch, encoder: Encoder, rule: str) -> KernelOutput:
    """Count each text's tokens by the section that they fall to, and those that fall to none."""
    text_offsets = _char_offsets(batch["text"])
    sections = batch["sections"].flatten()
    row, number = ragged_range(
        batch["sections"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = _remove_section_overlaps(
        sections, text_offsets[row], text_offsets[row + 1]
    )

    # The characters are tiled with cells. A cell belongs to a section, or else to its text's entry after all sections.
    edges = np.unique(np.concatenate([text_offsets, starts, ends]))
    owner = len(row) + np.searchsorted(text_offsets, edges[:-1], "right") - 1
    first_cell = np.searchsorted(edges, starts)
    n_cells = np.searchsorted(edges, ends) - first_cell
    owner[concat_ranges(first_cell, n_cells)] = np.repeat(np.arange(len(row)), n_cells)
    merged = run_offsets(owner)
    edges, owner = edges[merged], owner[merged[:-1]]

    cell, crosses = _assign_tokens_to_cells(*encoder.spans(batch["text"]), edges, rule)
    row = np.append(row, np.arange(batch.num_rows))
    n_tokens, n_crossing = (
        np.bincount(owner[cells], minlength=len(row)) for cells in (cell, cell[crosses])
    )
    has_sections = np.bincount(row[: len(number)], minlength=batch.num_rows) > 0
    shown = np.flatnonzero(
        (np.arange(len(row)) < len(number)) | (n_tokens > 0) | ~has_sections[row]
    )
    section = pa.array(shown, mask=shown >= len(number))
    origin = text_offsets[row[: len(number)]]
    described = {
        "section_no": number,
        "name": sections.field("name"),
        "start": starts - origin,
        "end": ends - origin,
    }
    counted = {
        "n_tokens": n_tokens,
        "n_crossing": n_crossing,
        "doc_tokens": np.bincount(row, n_tokens)[row],
    }
    columns = {
        name: pa.array(values).take(section) for name, values in described.items()
    }
    yield row[shown], columns | {
        name: values[shown] for name, values in counted.items()
    }


def _remove_section_overlaps(
    sections: pa.StructArray, text_start: np.ndarray, text_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sections' bounds within their texts, without the characters of sections that start earlier."""
    size = text_end - text_start
    starts = text_start + np.clip(
        sections.field("start").fill_null(0).to_numpy(), 0, size
    )
    ends = text_start + np.clip(
        pc.coalesce(sections.field("end"), pa.array(size)).to_numpy(), 0, size
    )
    order = np.argsort(starts, kind="stable")
    starts[order[1:]] = np.maximum(
        starts[order[1:]], np.maximum.accumulate(ends[order[:-1]])
    )
    starts = np.minimum(starts, text_end)
    return starts, np.maximum(starts, ends)


def _assign_tokens_to_cells(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to the cells between ``edges``: each token's cell, and whether it overlaps more than one."""
    first = np.searchsorted(edges[:-1], starts, "right") - 1
    crosses = ends > edges[first + 1]
    tokens = np.flatnonzero(crosses)
    n_cells = np.searchsorted(edges, ends[tokens]) - first[tokens]
    token = np.repeat(tokens, n_cells)
    cell = concat_ranges(first[tokens], n_cells)
    overlap = np.minimum(ends[token], edges[cell + 1]) - np.maximum(
        starts[token], edges[cell]
    )
    preference = {"first": cell, "last": -cell, "majority": -overlap}[rule]
    first[tokens] = cell[
        np.lexsort((preference, token))[counts_to_offsets(n_cells)[:-1]]
    ]
    return first, crosses
