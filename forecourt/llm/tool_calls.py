"""Convert chat logs with tool calls to canonical JSON for training, using only built-in DataFrame functions.

Logs store tool results in arrival order. Each result is hash-joined to its call, the calls within a message are
sorted topologically, and their results follow in the same order. Arguments are validated against the tool schemas.
Invalid records are never dropped: validation errors are reported in ``faults`` alongside the JSON.

The join shuffles only call ids and positions, deduplicated to one row per id on each side. Texts and arguments are
shuffled once, by conversation, and then combined with the join output. A skewed conversation too large for one task
follows the same steps across many tasks: it is assembled per message and numbered in slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    first,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    when,
)

from forecourt.llm.expressions import let, true_condition_names
from forecourt.llm.frames import checkpoint, row_key
from forecourt.llm.json_schemas import find_schema_violations
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordered import OrderedGroups
from forecourt.operators.skew import SkewProfile
from forecourt.scratch import MaterializedTable

# The tool calls in one message. ``arguments`` is JSON text, and ``after`` lists the call ids that a call depends on.
TOOL_CALLS_TYPE = (
    "array<struct<id:string,name:string,arguments:string,after:array<string>>>"
)
MESSAGE_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"

_MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
_MESSAGE_KEY = ["chat", "place"]


def format_chats(
    messages_df: DataFrame, tools_df: DataFrame, messages_per_part: int = 256
) -> DataFrame:
    """Return ``n_messages``, ``n_calls``, sorted ``faults`` and ``chat_json`` for each ``conv_id`` and ``part``.

    ``messages_df`` follows ``MESSAGE_SCHEMA``; a row with the role ``tool`` or a ``tool_call_id`` is a tool result.
    ``tools_df`` has a ``name`` and a JSON Schema in ``parameters``; duplicate names use the minimum schema string.
    A part has up to ``messages_per_part`` messages, excluding linked results, which always stay with their calls.
    Both the output JSON and each call's arguments have sorted keys, no extra whitespace and no null fields.

    Within a conversation, the first call and first result with the same id are linked. The error codes, each
    followed by that id, are ``duplicate_id``, ``unanswered``, ``early_result``, ``cycle``, ``unknown_tool``,
    ``malformed_arguments``, ``unlinked_result``, and schema violations. Unlinked results keep their turn. Calls
    blocked by a dependency cycle come last in their message; cross-message dependencies are left to turn order.

    Duplicate rows count once, rows with a null ``conv_id`` form one conversation, null turns sort last, and ties
    are broken by a row hash. Texts are never truncated. Other columns are ignored; empty input produces no rows.
    """
    if messages_per_part < 1:
        raise ValueError("A part needs at least one message")
    with_json_df = messages_df.select(
        *_MESSAGE_COLUMNS, to_json("tool_calls").alias("listed")
    )
    sort_key = struct(
        isnull("turn").alias("undated"),
        "turn",
        *row_key("role", "text", "listed", "tool_call_id"),
    )
    # Wrapping ids and turns in structs makes joins on them null-safe.
    keyed_df = with_json_df.select(
        struct("conv_id").alias("chat"), sort_key.alias("place"), *_MESSAGE_COLUMNS[2:]
    )
    schemas = checkpoint(
        tools_df.groupBy("name").agg(
            F.min("parameters").alias("parameters"), lit(True).alias("known")
        )
    )

    def format_subset(subset_df: DataFrame, skewed: bool) -> DataFrame:
        fragments_df = _build_message_fragments(subset_df, schemas)
        serialised_df = _serialise_messages(
            fragments_df if skewed else fragments_df.repartition("chat")
        )
        return _split_into_parts(
            OrderedGroups.of(serialised_df, ["chat"], ["anchor", "step"], skewed),
            messages_per_part,
        )

    skew_profile = SkewProfile.measure(keyed_df, ["chat"])
    if skew_profile.hot is None:
        return format_subset(keyed_df, skewed=False)
    regular_df, skewed_df = skew_profile.parted(keyed_df)
    return format_subset(regular_df, skewed=False).unionByName(
        format_subset(skewed_df, skewed=True)
    )


def _build_message_fragments(
    messages_df: DataFrame, schemas: MaterializedTable
) -> DataFrame:
    """Return rows keyed by message: one for its ``body``, one per ``call``, and one per call-result link."""
    body = struct(col("text").alias("content"), "role", "tool_call_id").alias("body")
    calls_df = _explode_ordered_calls(messages_df)
    return (
        messages_df.select(*_MESSAGE_KEY, body)
        .unionByName(_validate_calls(calls_df, schemas), allowMissingColumns=True)
        .unionByName(
            _link_calls_to_results(calls_df, messages_df), allowMissingColumns=True
        )
    )


def _explode_ordered_calls(messages_df: DataFrame) -> DataFrame:
    """Explode to one row per call, with ``step`` as its topological position within the message."""
    sorted_df = messages_df.where("size(tool_calls) > 0").select(
        *_MESSAGE_KEY,
        inline(array(let(array_compact("tool_calls"), _topological_sort))),
    )
    exploded_df = sorted_df.select(
        *_MESSAGE_KEY,
        size("placed").alias("placed"),
        posexplode(concat("placed", "waiting")).alias("step", "call"),
    )
    return exploded_df.selectExpr(
        *_MESSAGE_KEY,
        "step",
        "call.id",
        "call.name",
        "call.arguments",
        "step >= placed AS cyclic",
    )


def _topological_sort(calls: Column) -> Column:
    """Sort calls into ``placed`` level by level with Kahn's algorithm. Calls blocked by a cycle stay in ``waiting``."""

    def process_level(state: Column, _: Column) -> Column:
        def move_ready_calls(pending_ids: Column) -> Column:
            def is_blocked(call: Column) -> Column:
                return coalesce(arrays_overlap(call["after"], pending_ids), lit(False))

            sorted_calls = concat(
                state["placed"],
                F.filter(state["waiting"], lambda call: ~is_blocked(call)),
            )
            return struct(
                sorted_calls.alias("placed"),
                F.filter(state["waiting"], is_blocked).alias("waiting"),
            )

        return when(
            size(state["waiting"]) > 0, let(state["waiting"]["id"], move_ready_calls)
        ).otherwise(state)

    return aggregate(
        calls,
        struct(F.slice(calls, 1, 0).alias("placed"), calls.alias("waiting")),
        process_level,
    )


def _validate_calls(calls_df: DataFrame, schemas: MaterializedTable) -> DataFrame:
    """Return each ``call`` with canonical arguments and its validation errors. Malformed JSON is left unchanged."""
    parsed_df = lookup_join(calls_df, schemas, ["name"], "left").withColumn(
        "parsed", try_parse_json("arguments")
    )
    call_errors = true_condition_names(
        cycle=col("cyclic"),
        unknown_tool=isnull("known"),
        malformed_arguments=isnull("parsed"),
    )
    errors = concat(
        call_errors, find_schema_violations(col("parsed"), col("parameters"))
    ).alias("faults")
    arguments = coalesce(to_json("parsed"), "arguments").alias("arguments")
    return parsed_df.select(
        *_MESSAGE_KEY, struct("step", "id", "name", arguments, errors).alias("call")
    )


def _link_calls_to_results(calls_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Join calls to results, emitting an ``outcome`` row for the call and an ``answers`` row for any matched result."""
    first_calls_df = (
        calls_df.where("id IS NOT NULL")
        .groupBy("chat", "id")
        .agg(F.min(struct("place", "step")).alias("at"))
    )
    results_by_id = messages_df.where("tool_call_id IS NOT NULL").groupBy(
        "chat", col("tool_call_id").alias("id")
    )
    first_results_df = results_by_id.agg(F.min("place").alias("result"))
    links_df = first_calls_df.join(
        first_results_df.hint("shuffle_hash"), ["chat", "id"], "left"
    )

    errors = true_condition_names(
        unanswered=isnull("result"),
        early_result=col("result.turn") < col("at.place.turn"),
    )
    is_call_side = col("to_call")
    exploded_df = links_df.withColumn("to_call", explode(lit([True, False]))).where(
        is_call_side | isnotnull("result")
    )
    return exploded_df.select(
        "chat",
        when(is_call_side, col("at.place")).otherwise(col("result")).alias("place"),
        when(is_call_side, struct("at.step", errors.alias("faults"))).alias("outcome"),
        when(~is_call_side, col("at")).alias("answers"),
    )


def _serialise_messages(fragments_df: DataFrame) -> DataFrame:
    """Serialise each message to ``json``. A linked result takes its ``anchor`` and ``step`` sort keys from its call."""
    assembled_df = fragments_df.groupBy(*_MESSAGE_KEY).agg(
        first("body", ignorenulls=True).alias("body"),
        first("answers", ignorenulls=True).alias("answers"),
        sort_array(collect_set("call")).alias("calls"),
        map_from_entries(collect_list("outcome")).alias("outcomes"),
    )

    def format_call(call: Column) -> Column:
        function = struct(
            call["arguments"].alias("arguments"), call["name"].alias("name")
        )
        return struct(
            function.alias("function"),
            call["id"].alias("id"),
            lit("function").alias("type"),
        )

    def get_call_errors(call: Column) -> Column:
        unlinked_errors = true_condition_names(
            duplicate_id=call["id"].isNotNull(), unanswered=lit(True)
        )
        link_errors = coalesce(
            try_element_at("outcomes", call["step"]), unlinked_errors
        )
        return transform(
            concat(call["faults"], link_errors),
            lambda error: concat_ws(" ", error, call["id"]),
        )

    is_unlinked = expr(
        "(body.role = 'tool' OR body.tool_call_id IS NOT NULL) AND answers IS NULL"
    )
    result_errors = array_compact(
        array(
            when(
                is_unlinked, concat_ws(" ", lit("unlinked_result"), "body.tool_call_id")
            )
        )
    )
    message = struct(
        "body.*",
        when(size("calls") > 0, transform("calls", format_call)).alias("tool_calls"),
    )
    return assembled_df.select(
        "chat",
        coalesce("answers.place", "place").alias("anchor"),
        coalesce("answers.step", lit(-1)).alias("step"),
        size("calls").alias("n_calls"),
        concat(flatten(transform("calls", get_call_errors)), result_errors).alias(
            "faults"
        ),
        to_json(message, {"ignoreNullFields": "true"}).alias("json"),
    )


def _split_into_parts(
    ordered_messages: OrderedGroups, messages_per_part: int
) -> DataFrame:
    is_anchor = (col("step") < 0).cast("int")
    numbered_df = ordered_messages.with_total(is_anchor, "leading", "before").rows()
    part_idx = floor((col("before") + is_anchor - 1) / messages_per_part)
    json_messages = sort_array(collect_list(struct("anchor", "step", "json")))["json"]
    parts_df = numbered_df.groupBy("chat", part_idx.alias("part")).agg(
        count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        sort_array(flatten(collect_list("faults"))).alias("faults"),
        concat(lit('{"messages":['), array_join(json_messages, ","), lit("]}")).alias(
            "chat_json"
        ),
    )
    return parts_df.select("chat.conv_id", *parts_df.columns[1:])
