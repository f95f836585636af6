"""Convert conversations into training examples: one per assistant turn, with all earlier turns as context.

Each turn is serialized as ``<turn>role<text>text</turn>`` plus a newline. Roles and texts are escaped by
doubling backslashes and inserting a backslash after the ``<`` of each of the three markers. This prevents
content from closing its turn or injecting another, and lets ``parse_turns`` recover the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<turn>", "<text>", "</turn>"
_TURN_SUFFIX = f"{CLOSE}\n"

# Target output characters and minimum batch size per task when splitting one conversation's examples.
CHARS_PER_TASK = 64 * 2**20
EXAMPLES_PER_TASK = 16


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers in ``text``. Null becomes an empty string."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for marker in (OPEN, BODY, CLOSE):
        text = F.replace(text, F.lit(marker), F.lit(f"<\\{marker[1:]}"))
    return text


def unescape(text: Column) -> Column:
    """Remove the escaping added by ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example into an array of ``role``/``text`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        role, text = (unescape(F.substring_index(turn, BODY, side)) for side in (1, -1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(f"(?s){OPEN}(.*?){CLOSE}"), 1), parse_turn
    )


def expand_conversations(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Expand ``conv_id, turn, role, text`` rows into one training example per ``target_role`` turn.

    Each example has ``conv_id``, a zero-based ``example`` index, the formatted ``text`` up to and including
    the reply, ``is_last``, and a loss mask from ``loss_start`` to ``loss_end`` (code points, end exclusive)
    covering only that reply's text. With ``keep_unanswered``, a conversation that does not end with a
    reply gets a final example containing all its turns, with an empty mask and ``is_trainable`` false.

    Turns are ordered by ``turn`` (nulls last), then role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, other
    columns are ignored, and empty input produces empty output. Nothing is truncated, so each conversation
    must fit in a single row: its last example contains the full transcript.
    """
    regular_examples, long_examples = expand_by_length(
        turns, target_role, keep_unanswered
    )
    return regular_examples.unionByName(long_examples)


def expand_by_length(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expand_conversations`` examples as separate DataFrames for regular and long conversations.

    The first stays partitioned by ``conv_id``, so grouping it by conversation needs no shuffle. Output grows
    quadratically with conversation length, so long ones are repartitioned in batches of about ``CHARS_PER_TASK``.
    """
    batch_size = F.greatest(
        (CHARS_PER_TASK / F.length("transcript")).cast("int"), F.lit(EXAMPLES_PER_TASK)
    )
    size_cols = {"n_examples": F.size("cuts"), "per_task": batch_size}
    transcripts = _build_transcripts(turns, target_role, keep_unanswered).withColumns(
        size_cols
    )
    is_long = F.col("n_examples") > F.col("per_task")
    batches = (
        transcripts.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.col("n_examples") - 1, "per_task")),
        )
        .withColumn("cuts", F.slice("cuts", F.col("first") + 1, "per_task"))
        .withColumn("transcript", F.left("transcript", F.element_at("cuts", -1)["end"]))
        .repartition("conv_id", "first")
    )
    return _explode_examples(
        transcripts.filter(~is_long).withColumn("first", F.lit(0))
    ), _explode_examples(batches)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from formatted examples for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` (each turn's role and text, both newline-terminated) come from the
    last example. ``loss_chars`` and ``loss_sha256`` cover the unescaped text of all loss masks, in order.
    ``formatted_chars`` is the total length of all examples, and ``n_trainable`` counts those with a reply.
    """
    start = F.col("loss_start")
    end = F.col("loss_end")
    parsed_examples = examples.select(
        "conv_id",
        "is_trainable",
        F.length("text").alias("chars"),
        F.struct(
            "example", unescape(F.substr("text", start + 1, end - start)).alias("text")
        ).alias("loss"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count_if("is_trainable").alias("n_trainable"),
    )
    loss_cols = F.length("loss").cast("long").alias("loss_chars"), F.sha2(
        "loss", 256
    ).alias("loss_sha256")
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_trainable",
    )


def _build_transcripts(
    turns: DataFrame, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Build one formatted transcript per conversation, with its example boundaries in ``cuts``."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    header = F.concat(F.lit(OPEN), escape(F.col("role")), F.lit(BODY))
    formatted = F.concat(header, escape(F.col("text")), F.lit(_TURN_SUFFIX))
    turns_with_offsets = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .select(
            "conv_id",
            formatted.alias("formatted"),
            F.length(header).alias("head_chars"),
            F.col("role").eqNullSafe(target_role).alias("is_trainable"),
            F.sum(F.length(formatted)).over(cumulative_window).cast("int").alias("end"),
            F.lead(F.lit(False), default=True).over(turn_window).alias("is_final"),
        )
    )
    loss_end = F.col("end") - len(_TURN_SUFFIX)
    reply_start = F.col("end") - F.length("formatted") + F.col("head_chars")
    loss_start = F.when(F.col("is_trainable"), reply_start).otherwise(loss_end)
    boundary = F.struct(
        "end",
        loss_start.alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_trainable",
    )
    is_example_end = F.col("is_trainable") | (
        F.col("is_final") & F.lit(keep_unanswered)
    )
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "formatted")))["formatted"], ""
        ).alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_example_end, boundary))).alias("cuts"),
    )


def _explode_examples(batches: DataFrame) -> DataFrame:
    """Explode each transcript's ``cuts`` into one row per example, indexed from ``first``."""
    example_index = F.col("first") + F.col("index")
    return batches.select("*", F.posexplode("cuts").alias("index", "cut")).select(
        "conv_id",
        example_index.alias("example"),
        F.left("transcript", "cut.end").alias("text"),
        "cut.loss_start",
        "cut.loss_end",
        "cut.is_trainable",
        (example_index == F.col("n_examples") - 1).alias("is_last"),
    )
