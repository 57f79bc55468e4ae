"""Chat logs to training text: events folded into final messages, then rendered.

A log has one row per event of a conversation. ``fold_events`` replays them by sequence number:
an event of kind ``message``, ``edit`` or ``regenerate`` sets the whole text of its message, a
``delta`` adds to it. ``render`` puts each conversation's messages in order and writes

    <|role|>text<|end|>

and a line break for every one. Control strings inside texts and roles are escaped, so the
rendered text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>\n"


def escape(text: Column) -> Column:
    r"""``\`` becomes ``\b``, then ``|`` next to an angle bracket becomes ``\p``."""
    marked = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.replace(F.replace(marked, F.lit("<|"), F.lit("<\\p")), F.lit("|>"), F.lit("\\p>"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, position, role, text): each message as its last events leave it.

    ``events`` has conv_id, message (which tells a conversation's messages apart), seq, kind, role
    and text. A message stands where its first event does. Its role is that of the last event
    with a role. Null texts are empty; a message with deltas only is made of them.
    """
    event = F.struct(
        F.col("seq").isNull().alias("late"),
        "seq",
        (F.col("kind") != "delta").alias("sets"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    log = F.col("log")
    last_set = F.array_position(F.reverse(F.transform(log, lambda e: e["sets"])), True)
    size = F.size(log).cast("long")
    since = F.when(last_set > 0, size - last_set + 1).otherwise(F.lit(1))
    final = F.slice(log, since.cast("int"), F.size(log))
    roles = F.filter(F.transform(log, lambda e: e["role"]), lambda r: r != "")
    return (
        events.groupBy("conv_id", "message")
        .agg(F.array_sort(F.collect_list(event)).alias("log"))
        .select(
            "conv_id",
            "message",
            F.struct(log[0]["late"].alias("late"), log[0]["seq"].alias("seq")).alias("position"),
            F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
            F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, segments): each conversation as pieces (text, loss) that follow each other.

    The joined pieces are the rendered text; ``loss`` marks those to learn from, the texts of
    assistant messages. Messages at one position follow each other by role, then text.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    pieces = lambda m: F.array(
        piece(F.concat(F.lit("<|"), escape(m["role"]), F.lit("|>")), no),
        piece(escape(m["text"]), m["role"] == "assistant"),
        piece(F.lit(END), no),
    )
    ordered = F.array_sort(F.collect_list(F.struct("position", "role", "text")))
    return (
        messages.groupBy("conv_id")
        .agg(ordered.alias("messages"))
        .select("conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    )


def formatted(segments: Column) -> Column:
    """The rendered text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text to learn from, unescaped."""
    learned = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def read_back(text: Column) -> Column:
    """The messages (role, text) of a rendered text."""
    parts = F.split(text, r"<\|end\|>\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            unescape(F.substring_index(F.substring(part, 3, 2**31 - 1), "|>", 1)).alias("role"),
            unescape(
                F.substring(part, F.locate("|>", part) + F.lit(2), F.length(part))
            ).alias("text"),
        ),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render a table of finished turns (conv_id, turn, role, text) and read the result back.

    Every row is one turn, repeated rows too; turns without a number come last. Digests:
    ``turns_sha256`` of role and text of every turn, each followed by a line break;
    ``loss_sha256`` of the text to learn from. ``loss_chars`` and ``formatted_chars`` count
    characters.
    """
    events = conversations.select(
        "conv_id",
        F.monotonically_increasing_id().alias("message"),
        F.col("turn").alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )
    texts = render(fold_events(events)).select(
        "conv_id",
        formatted(F.col("segments")).alias("formatted"),
        loss_text(F.col("segments")).alias("loss"),
    )
    turns = texts.withColumn("turns", read_back(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
