"""Conversations as token sequences with a loss mask.

Every turn is encoded on its own and set between two control tokens, whose ids
lie above the vocabulary, so no text can ever produce them:

    system     <<SYS>> text <</SYS>>
    user       [INST] text [/INST]
    assistant  <s> text </s>
    any other  [ROLE] role [SAYS] text [/ROLE]

Control strings that occur inside a text are escaped by a backslash after
their first character (one more if there are some already), which
``unescape`` takes back, so a formatted conversation can also be printed and
parsed without doubt.

The loss mask covers exactly what the assistant says, without its control
tokens.  It comes from adding up +1 where such a text begins and -1 where it
ends.

Long conversations are cut into pieces of at most ``PIECE`` tokens while they
stream through, so no conversation has to fit in memory; only a single turn
has to.  Turns are ordered by number, then role and a hash of the text; repeated rows stay.
Null texts and roles are empty.  Turns without a conversation id form one
conversation.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableveil.llm.bpe import byte_alphabet

BYTE_BPE = "byte_bpe_50k.json"
PIECE = 65_536
CONTROLS = ("<<SYS>>", "<</SYS>>", "[INST]", "[/INST]", "<s>", "</s>", "[ROLE]", "[SAYS]", "[/ROLE]")
AROUND = {"system": (0, 1), "user": (2, 3), "assistant": (4, 5)}
_OTHER, _SAYS, _END = 6, 7, 8
_LOSS_ROLE = "assistant"

_parts = "|".join(f"(?<={regex.escape(c[0])}){{}}{regex.escape(c[1:])}" for c in CONTROLS)
_PLAIN = regex.compile(_parts.replace("{}", r"(?=\\*") .replace("|", ")|") + ")")
_ESCAPED = regex.compile(_parts.replace("{}", r"\\(?=\\*").replace("|", ")|") + ")")


def escape(text: str) -> str:
    """Make control strings in a text harmless."""
    return _PLAIN.sub(r"\\", text)


def unescape(text: str) -> str:
    """Take back what ``escape`` did."""
    return _ESCAPED.sub("", text)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, list[bytes]]:
    """The tokenizer, and the bytes that each of its ids and each control token stands for."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    alphabet = byte_alphabet()
    size = tokenizer.get_vocab_size()
    table = [bytes(alphabet.get(c, 63) for c in tokenizer.id_to_token(i)) for i in range(size)]
    return tokenizer, table + [c.encode() for c in CONTROLS]


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def encode_turns(role: Column, text: Column, tokenizer: str) -> Column:
    """A struct of ``ids`` and ``loss`` (1 under the loss mask) for each turn."""
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.int8()))])

    @F.arrow_udf("ids array<int>, loss array<tinyint>")
    def encode(roles: pa.Array, texts: pa.Array) -> pa.Array:
        bpe, table = _tokenizer(tokenizer)
        first = len(table) - len(CONTROLS)
        names = [r or "" for r in roles.to_pylist()]
        bodies = [e.ids for e in bpe.encode_batch([escape(t or "") for t in texts.to_pylist()], add_special_tokens=False)]
        ids: list[int] = []
        ends, changes = [0], []
        for name, body in zip(names, bodies):
            if name in AROUND:
                opening, closing = AROUND[name]
                ids.append(first + opening)
            else:
                closing = _END
                ids += [first + _OTHER, *bpe.encode(escape(name), add_special_tokens=False).ids, first + _SAYS]
            if name == _LOSS_ROLE:
                changes += [(len(ids), 1), (len(ids) + len(body), -1)]
            ids += body
            ids.append(first + closing)
            ends.append(len(ids))
        steps = np.zeros(len(ids) + 1, np.int8)
        for at, change in changes:
            steps[at] += change
        offsets = pa.array(ends, pa.int32())
        loss = pa.array(np.cumsum(steps, dtype=np.int8)[:-1])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.ListArray.from_arrays(offsets, loss)],
            fields=list(kind),
        )

    return encode(role, text)


def format_conversations(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token sequences of all conversations: ``conv_id``, ``piece`` (from 0), ``ids`` and ``loss``.

    ``turns`` has the columns conv_id, turn, role and text.  They are encoded
    where they lie; only then do a conversation's turns come together.
    """
    encoded = turns.select(
        "conv_id", "turn", "role", F.xxhash64("text").alias("tie"),
        encode_turns(F.col("role"), F.col("text"), tokenizer or default_tokenizer()).alias("tokens"),
    )
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "tie")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, piece, ids, loss = None, 0, [], []
        started = False

        def row() -> pa.RecordBatch:
            columns = [
                pa.array([open_id], pa.int64()), pa.array([piece], pa.int64()),
                pa.array([np.concatenate(ids)], pa.list_(pa.int32())), pa.array([np.concatenate(loss)], pa.list_(pa.int8())),
            ]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "ids", "loss"])

        for batch in batches:
            tokens = batch["tokens"]
            for conv_id, turn_ids, turn_loss in zip(batch["conv_id"].to_pylist(), tokens.field("ids"), tokens.field("loss")):
                if started and (conv_id != open_id or sum(map(len, ids)) + len(turn_ids) > PIECE):
                    yield row()
                    piece = piece + 1 if conv_id == open_id else 0
                    ids, loss = [], []
                started, open_id = True, conv_id
                ids.append(turn_ids.values.to_numpy())
                loss.append(turn_loss.values.to_numpy())
        if started:
            yield row()

    return ordered.select("conv_id", "tokens").mapInArrow(
        assemble, "conv_id long, piece long, ids array<int>, loss array<tinyint>"
    )


class _Digest:
    """What one conversation says, gathered turn by turn."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = sha256(), sha256()

    def add(self, tokens: np.ndarray, loss: np.ndarray, table: list[bytes]) -> None:
        """Read one turn, from its opening to its closing control token."""
        first = len(table) - len(CONTROLS)
        decode = lambda part: b"".join(map(table.__getitem__, part.tolist())).decode("utf-8", "replace")
        self.chars += len(decode(tokens))
        opening = int(tokens[0]) - first
        start = 1
        role = next((name for name, pair in AROUND.items() if pair[0] == opening), None)
        if role is None:
            start = int(np.argmax(tokens == first + _SAYS)) + 1
            role = unescape(decode(tokens[1 : start - 1]))
        text = unescape(decode(tokens[start:-1]))
        self.turns += 1
        self.all.update(f"{role}\n{text}\n".encode())
        learned = unescape(decode(tokens[loss == 1]))
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())


def conversation_digests(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Format all conversations and describe what can be read back from the sequences.

    ``turns_sha256`` digests each turn's role and text, each followed by a line
    feed; ``loss_chars`` and ``loss_sha256`` tell what lies under the loss
    mask; ``formatted_chars`` counts the characters of the formatted text.
    """
    path = tokenizer or default_tokenizer()
    pieces = format_conversations(turns, path).repartition("conv_id").sortWithinPartitions("conv_id", "piece")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, table = _tokenizer(path)
        first = len(table) - len(CONTROLS)
        closing = np.array([first + c for c in (*(pair[1] for pair in AROUND.values()), _END)])
        open_id, digest = None, None

        def row() -> pa.RecordBatch:
            values = (
                open_id, digest.turns, digest.all.hexdigest(), digest.loss_chars, digest.loss.hexdigest(), digest.chars,
            )
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

        for batch in batches:
            for conv_id, ids, loss in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["loss"]):
                if digest is None or conv_id != open_id:
                    if digest:
                        yield row()
                    open_id, digest = conv_id, _Digest()
                tokens, mask = ids.values.to_numpy(), loss.values.to_numpy()
                start = 0
                for end in np.flatnonzero(np.isin(tokens, closing)) + 1:
                    digest.add(tokens[start:end], mask[start:end], table)
                    start = end
        if digest:
            yield row()

    return pieces.mapInArrow(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
