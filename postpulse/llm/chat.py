"""Conversations rebuilt from event logs and rendered as training text.

A log holds events in sequence: a message, streamed deltas that extend it,
edits that replace its text, and regenerations that drop a message and all
that followed it.  Folding leaves the final messages, which are then rendered
with turn marks; control strings inside texts are escaped reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Events of a conversation that are worked on together.
CHUNK = 4096
MARKED = re.compile(r"<\|turn (.*?)\|>\n(.*?)<\|end\|>\n", re.S)


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) from events (conv_id, seq, position,
    kind, role, text); kind is message, delta, edit or regenerate.

    Events apply in the order of seq.  A regeneration starts its position anew
    and voids all that came before it at that position or later ones.  NULL
    texts count as empty; the role is the last one named, or empty.  What is
    voided is found from the smallest position regenerated later on, first per
    chunk of the log and then within it, so no conversation is held whole."""
    events = events.withColumn("chunk", F.floor(F.col("seq") / CHUNK))
    cut = F.when(F.col("kind") == "regenerate", F.col("position"))
    later = Window.orderBy(F.col("chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    chunks = events.groupBy("conv_id", "chunk").agg(F.min(cut).alias("cut")).select(
        F.col("conv_id").alias("_c"), F.col("chunk").alias("_k"),
        F.min("cut").over(later.partitionBy("conv_id")).alias("later_cut"))
    after = (Window.partitionBy("conv_id", "chunk").orderBy(F.col("seq").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    known = events.withColumn("own_cut", F.min(cut).over(after)).join(
        chunks, F.col("conv_id").eqNullSafe(F.col("_c")) & (F.col("chunk") == F.col("_k")))
    lowest = F.least("own_cut", "later_cut")
    live = known.where(lowest.isNull() | (F.col("position") < lowest))
    ordered = F.sort_array(F.collect_list(F.struct(
        "seq", (F.col("kind") == "delta").alias("more"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    folded = live.groupBy("conv_id", "position").agg(ordered.alias("log"))
    # The text is the last full one and the deltas behind it.
    start = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(~e["more"], i))), F.lit(0))
    roles = F.filter("log", lambda e: e["role"] != "")
    return folded.select(
        "conv_id", "position",
        F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(F.filter("log", lambda e, i: i >= start), lambda e: e["text"]), "").alias("text"))


def escaped(text) -> F.Column:
    """Texts without a bare bar, which every turn mark holds."""
    return F.regexp_replace(text, r"([\\|])", r"\\$1")


def unescaped(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def render(messages: DataFrame) -> DataFrame:
    """Add ``formatted``, ``loss_start`` and ``loss_stop`` to final messages.

    The formatted turns of a conversation, joined by position, are its training
    text.  The loss covers the characters from start to stop of an assistant
    turn, its text alone, and nothing of other turns."""
    head = F.concat(F.lit("<|turn "), escaped(F.col("role")), F.lit("|>\n"))
    body = escaped(F.col("text"))
    counts = F.col("role") == "assistant"
    return messages.select(
        "*", F.concat(head, body, F.lit("<|end|>\n")).alias("formatted"),
        F.when(counts, F.length(head)).otherwise(0).cast("long").alias("loss_start"),
        F.when(counts, F.length(head) + F.length(body)).otherwise(0).cast("long").alias("loss_stop"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Digests per conversation, from the formatted turns and the loss mask alone.

    Streams each conversation in order through one task; only the running
    digests are held."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state, done = object(), None, []

        def close() -> None:
            if state:
                done.append((at, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

        for batch in batches:
            for conv_id, formatted, start, stop in batch.itertuples(index=False, name=None):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if state is None or conv_id != at:
                    close()
                    at, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in MARKED.findall(formatted):
                    state[0] += 1
                    state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode("utf-8", "surrogatepass"))
                loss = unescaped(formatted[start:stop])
                state[2] += len(loss)
                state[3].update(loss.encode("utf-8", "surrogatepass"))
                state[4] += len(formatted)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
            done = []
        close()
        yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
    return (rendered.select("conv_id", "position", "formatted", "loss_start", "loss_stop").repartition("conv_id")
            .sortWithinPartitions("conv_id", "position").drop("position").mapInPandas(
                digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                        "formatted_chars long"))
