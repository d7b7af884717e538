"""Reconstruct chat transcripts from email and forum threads, inferring reply relationships from quoted text.

Quoted sentences are hashed and matched to their source messages to find each message's parent. The first reply to a
message continues its conversation; later replies start new branches. Each message therefore appears exactly once,
with quotes stripped, either directly after its parent or at the start of a branch.

Only built-in functions are used. Short threads are shuffled once, after quotes are stripped, and then processed with
window functions. No single task holds an entire long thread, or all of its occurrences of a common sentence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.frames import join_null_safe
from clickloom.functions.measures import greatest, count_measure
from clickloom.llm.quotations import (
    normalised_sentences,
    strip_quoted_lines,
    split_passages,
    strip_attributions,
)
from clickloom.operators.skew import split_skewed_rows, with_preceding
from clickloom.scratch import IterationCheckpointer, materialize
from clickloom.settings import ThresholdSetting

# Maximum number of messages in a thread that is processed by a single task.
SPLIT_THREADS_ABOVE = ThresholdSetting("spark.clickloom.splitThreadsAbove", 2000)

_BLOCK_BITS = 12
# ChatML message delimiters.
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _sentence_hashes(text: Column) -> Column:
    def hash_passage(passage: Column) -> Column:
        def hash_sentence(sentence: Column) -> Column:
            level = passage["level"].alias("level")
            return F.struct(
                level,
                F.xxhash64(sentence).alias("hash"),
                F.length(sentence).alias("size"),
            )

        return F.transform(normalised_sentences(passage["text"]), hash_sentence)

    return F.flatten(F.transform(split_passages(text), hash_passage))


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each row's ``content`` and hash its ``sentences``. ``variant`` distinguishes rows with the same turn."""
    cleaned_df = messages.withColumn("text", strip_attributions("text"))
    return cleaned_df.select(
        "conv_id",
        "turn",
        F.xxhash64("role", "text").alias("variant"),
        "role",
        strip_quoted_lines("text").alias("content"),
        _sentence_hashes(F.col("text")).alias("sentences"),
    )


def _source_message() -> Column:
    """Return the message number for unquoted sentences. A quote is attributed to the latest preceding source."""
    return F.when(F.col("level") == 0, F.col("number"))


def _select_most_quoted(sentences_df: DataFrame) -> DataFrame:
    """Aggregate sentences to one row per message, selecting the top-ranked source (``writer``) as ``quoted``.

    Sources are ranked by outermost quote level, then total quoted length, then recency.
    """
    quote = F.when(
        (F.col("level") > 0) & F.col("writer").isNotNull(), F.struct("level", "writer")
    )
    rank_key = F.when(
        F.col("quote").isNotNull(),
        F.struct(-F.col("quote.level"), "size", "quote.writer"),
    )
    message = F.any_value("message", True).alias("message")
    return (
        sentences_df.groupBy("conv_id", "number", quote.alias("quote"))
        .agg(F.sum("size").alias("size"), message)
        .groupBy("conv_id", "number")
        .agg(F.max(rank_key)["writer"].alias("quoted"), message)
    )


def _parent() -> Column:
    return F.coalesce("quoted", F.when(F.col("number") > 0, F.col("number") - 1))


def _branch_root() -> Column:
    """Return the number of the first message in each message's branch, for threads that fit in one task.

    Each run of consecutive replies is traversed in one step, by jumping to the parent of the run's head.
    A branch root points to the bitwise complement of its own number, which is negative and so ends the traversal.
    """
    number = F.col("number")
    parent = F.col("parent")
    continues = F.col("continues")
    latest_first = Window.partitionBy("conv_id").orderBy(number.desc())
    thread_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    back_pointer = (
        F.when(continues, parent).otherwise(F.bitwise_not(number)).alias("back")
    )
    heads = F.collect_list(
        F.when(~continues | (parent != number - 1), F.struct(number, back_pointer))
    ).over(thread_window)

    def follow_pointer(current: Column, head: Column) -> Column:
        return F.when(head["number"] <= current, head["back"]).otherwise(current)

    return F.bitwise_not(F.aggregate(heads, number, follow_pointer))


def _link_short_threads(parsed_df: DataFrame) -> DataFrame:
    """Assign branches and positions in short threads. Every step is keyed by thread, so only the first shuffles."""
    window = Window.partitionBy("conv_id").orderBy("turn", "variant")
    ranks = {
        "number": F.dense_rank().over(window).cast("long") - 1,
        "copy": F.row_number().over(window),
    }
    deduped_df = parsed_df.withColumns(
        ranks | {"first_copy": F.rank().over(window)}
    ).filter("copy = first_copy")
    # Attach the message payload to its first sentence to avoid joining it back later.
    sentences_df = deduped_df.select(
        "*", F.posexplode_outer("sentences").alias("at", "sentence")
    )
    message = F.when(
        F.coalesce("at", F.lit(0)) == 0, F.struct("turn", "role", "content")
    ).alias("message")
    hash_window = Window.partitionBy("conv_id", "hash").orderBy(
        "number", F.desc("level")
    )
    attributed_df = (
        sentences_df.select("conv_id", "number", "sentence.*", message)
        .withColumn(
            "writer",
            F.max(_source_message()).over(
                hash_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter((F.col("level") > 0) | F.col("message").isNotNull())
    )
    first_reply = F.min("number").over(Window.partitionBy("conv_id", "parent"))
    return (
        _select_most_quoted(attributed_df)
        .select("conv_id", "number", "message.*", "quoted", _parent().alias("parent"))
        .withColumn(
            "continues", F.col("parent").isNotNull() & (F.col("number") == first_reply)
        )
        .withColumn("branch", _branch_root())
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("conv_id", "branch").orderBy("number")
            )
            - 1,
        )
    )


def _number_messages(parsed_df: DataFrame) -> DataFrame:
    """Deduplicate messages and assign each a zero-based ``number`` within its thread."""
    deduped_df = parsed_df.groupBy("conv_id", "turn", "variant").agg(
        F.min("message").alias("message")
    )
    null_turn_block = F.when(
        F.col("turn").isNull(), F.shiftright("variant", 64 - _BLOCK_BITS)
    )
    block = F.struct(F.shiftright("turn", _BLOCK_BITS), null_turn_block)
    numbered_df = with_preceding(
        deduped_df, ["conv_id"], block, ["turn", "variant"], {"number": count_measure()}
    )
    return materialize(numbered_df.drop("variant").fillna({"number": 0}), "numbers")


def _find_quoted_parents(parsed_df: DataFrame, numbered_df: DataFrame) -> DataFrame:
    """Return the number of the quoted parent for each ``message`` that contains quotes."""
    df = parsed_df.select("message", "sentences").join(numbered_df, "message")
    df = df.select("conv_id", "message", "number", F.inline("sentences"))
    block = F.shiftright("number", _BLOCK_BITS)
    order = ["number", F.desc("level")]
    attributed_df = with_preceding(
        df, ["conv_id", "hash"], block, order, {"writer": greatest(_source_message())}
    )
    return _select_most_quoted(attributed_df.filter(F.col("level") > 0)).select(
        "message", "quoted"
    )


def _build_reply_links(numbered_df: DataFrame, quoted_df: DataFrame) -> DataFrame:
    """Add each message's ``parent`` and a ``continues`` flag that marks the first reply to that parent."""
    df = materialize(
        numbered_df.join(quoted_df, "message", "left").withColumn("parent", _parent()),
        "replies",
    )
    first_replies_df = df.groupBy("conv_id", "parent").agg(
        F.min("number").alias("first_reply")
    )
    continues = F.col("parent").isNotNull() & (F.col("number") == F.col("first_reply"))
    return (
        join_null_safe(df, first_replies_df, ["conv_id", "parent"])
        .withColumn("continues", continues)
        .drop("first_reply")
    )


def _assign_branch_positions(links_df: DataFrame) -> DataFrame:
    """Add each message's ``branch`` (its root message's number) and ``place`` (its distance from that root).

    A window function first collapses runs of consecutive replies. Pointer jumping resolves the rest: each iteration
    doubles the number of runs that an unresolved message has traversed.
    """
    number = F.col("number")
    continues = F.col("continues")
    checkpointer = IterationCheckpointer("places")
    window = Window.partitionBy("conv_id", F.shiftright(number, _BLOCK_BITS)).orderBy(
        number
    )
    follows_previous = continues & F.col("parent").eqNullSafe(
        F.lag(number).over(window)
    )
    run_head = F.last(
        F.when(~F.col("follows"), F.struct(number, "parent", continues)),
        ignorenulls=True,
    ).over(window)
    pointer_cols = {
        "branch": F.when(F.col("head.continues"), F.col("head.parent")).otherwise(
            F.col("head.number")
        ),
        "place": number - F.col("head.number") + F.col("head.continues").cast("long"),
        "continues": F.col("head.continues"),
    }
    runs_df = links_df.withColumn("follows", follows_previous).withColumn(
        "head", run_head
    )
    state_df = checkpointer.advance(
        runs_df.withColumns(pointer_cols).drop("follows", "head")
    )
    while not state_df.filter("continues").isEmpty():
        ancestors_df = state_df.select(
            "conv_id", number.alias("branch"), F.struct(*pointer_cols).alias("ahead")
        )
        updated_df = join_null_safe(
            state_df.filter("continues"), ancestors_df, ["conv_id", "branch"]
        ).withColumns(
            {
                "branch": F.col("ahead.branch"),
                "place": F.col("place") + F.col("ahead.place"),
                "continues": F.col("ahead.continues"),
            }
        )
        state_df = checkpointer.advance(
            state_df.filter(~F.col("continues")).unionByName(updated_df.drop("ahead"))
        )
    return state_df


def _link_long_threads(parsed_df: DataFrame) -> DataFrame:
    """Assign branches and positions in long threads. Content is materialized and joined back on a ``message`` id."""
    messages_df = materialize(
        parsed_df.withColumn("message", F.monotonically_increasing_id()), "messages"
    )
    numbered_df = _number_messages(messages_df)
    linked_df = _assign_branch_positions(
        _build_reply_links(numbered_df, _find_quoted_parents(messages_df, numbered_df))
    )
    return linked_df.join(messages_df.select("message", "role", "content"), "message")


def _format_chatml(message: Column) -> Column:
    """Format a message as ChatML, escaping delimiters in its role or content so they cannot be read as boundaries."""
    escaped = F.regexp_replace(
        F.concat(message["role"], F.lit("\n"), message["content"]), r"<\|(?=im_)", "< |"
    )
    return F.concat(F.lit(_OPEN), escaped, F.lit(f"{_CLOSE}\n"))


def _build_transcripts(linked_df: DataFrame, part_messages: int) -> DataFrame:
    return (
        linked_df.groupBy(
            "conv_id", "branch", F.floor(F.col("place") / part_messages).alias("part")
        )
        .agg(
            F.min_by("parent", "number").alias("replies_to"),
            F.count("*").alias("n_messages"),
            F.count("quoted").alias("n_linked"),
            F.sort_array(
                F.collect_list(F.struct("number", "turn", "role", "content"))
            ).alias("messages"),
        )
        .withColumn("text", F.array_join(F.transform("messages", _format_chatml), ""))
    )


def reconstruct_conversations(
    messages: DataFrame, part_messages: int = 256
) -> DataFrame:
    """Build reply-ordered conversations from ``conv_id`` (thread id), ``turn`` (sort order), ``role`` and ``text``.

    Messages are numbered from 0 within their thread. The result has one row per ``conv_id``, ``branch`` (the number
    of its root message) and ``part``; conversations longer than ``part_messages`` are split into multiple parts.
    ``replies_to`` is the parent number of the row's first message. ``messages`` lists ``number``, ``turn``, ``role``
    and ``content``, ``n_linked`` counts the messages linked by a quote, and ``text`` is the ChatML transcript.

    A message with no recognisable quote is treated as a reply to the previous one. Rows are deduplicated, and ties
    on turn are broken by a hash. Null turns sort first, and null thread ids form one thread. A null role becomes
    ``unknown``; null or fully quoted text produces empty content. Other columns are ignored.
    """
    if part_messages < 1:
        raise ValueError(f"part_messages must be at least 1, got {part_messages}")
    role = F.coalesce("role", F.lit("unknown")).alias("role")
    df = messages.select("conv_id", F.col("turn").cast("long"), role, "text")
    short_df, long_df = split_skewed_rows(
        df, ["conv_id"], SPLIT_THREADS_ABOVE.of(messages.sparkSession)
    )
    result_df = _build_transcripts(
        _link_short_threads(_parse_messages(short_df)), part_messages
    )
    if long_df is None:
        return result_df
    return result_df.unionByName(
        _build_transcripts(_link_long_threads(_parse_messages(long_df)), part_messages)
    )
