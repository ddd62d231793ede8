"""Convert reply trees to training conversations with a loss mask, using built-in DataFrame and SQL functions."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from modelmill.functions.sql import aggregate, literal, with_columns
from modelmill.llm.expressions import let
from modelmill.workspace import (
    SHUFFLE_CLEANUP_CONF,
    Scratch,
    checkpoint,
    using_settings,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    delimiter and of the ``reserved`` strings of other templates. Escaping is lossless and prevents message content
    from opening or closing a turn.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        delimiters = self.controls[:3]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two or more characters and no backslash"
            )
        if any(
            other.startswith(delim[i:])
            for delim in delimiters
            for other in delimiters
            for i in range(1, len(delim))
        ):
            raise ValueError("no mark may start with the end of a mark")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text_expr: str) -> str:
        """Return a SQL expression that escapes backslashes and control strings in ``text_expr``."""
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return f"regexp_replace({text_expr}, {literal(rf'\\|{control_pattern}')}, {literal(r'$0\\')})"

    def unescape(self, text_expr: str) -> str:
        """Return a SQL expression that reverses ``escape``."""
        return f"regexp_replace({text_expr}, {literal(r'(?s)\\(.)')}, '$1')"


def to_reply_chains(turns_df: DataFrame) -> DataFrame:
    """Convert flat conversations (conv_id, turn, role, text) to messages whose parent is the previous turn.

    All rows are preserved, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    numbered_df = turns_df.selectExpr(
        "conv_id",
        "bigint(row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)) AS message_id",
        "role",
        "text",
    )
    return with_columns(numbered_df, parent_id="nullif(message_id - 1, 0)", score="0D")


def format_reply_trees(
    messages_df: DataFrame, branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render the top ``branches`` root-to-leaf paths of every tree as one conversation each.

    ``messages_df`` has conv_id, message_id, parent_id, role, text and score; other columns are ignored. Paths are
    ranked by mean score and length (both descending), then by leaf id. The result has conv_id, branch_rank, leaf_id,
    score, ``formatted`` and ``loss_spans``: the zero-based, end-exclusive code point ranges of the trained role's
    texts.

    Null roles and texts become empty strings, null or NaN scores become 0, and rows with a null conv_id form one tree.
    A message whose parent is null or missing is a root. Messages with a null id, and those in or descended from a
    cycle, are dropped. Duplicate rows for a message are merged using the minimum parent id, the maximum score and the
    minimum (role, text). Texts are never truncated, so a path must fit in one row. Empty input gives an empty result.

    Paths are selected eagerly, with early shuffle file cleanup enabled on the session while that runs.
    """
    normalised_df = messages_df.filter("message_id IS NOT NULL").selectExpr(
        "conv_id",
        "message_id",
        "parent_id",
        "coalesce(nanvl(double(score), 0D), 0D) AS score",
        "struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS content",
    )
    agg_exprs = (
        "min(parent_id) AS parent_id",
        "max(score) AS score",
        "min(content) AS content",
    )
    # Input partitioned by conversation is deduplicated without a shuffle. The struct makes the join key null-safe.
    deduped_df = with_columns(
        aggregate(normalised_df, ["conv_id", "message_id"], *agg_exprs),
        tree="struct(conv_id)",
    ).drop("conv_id")
    spark = messages_df.sparkSession
    with Scratch(spark) as scratch, using_settings(spark, SHUFFLE_CLEANUP_CONF):
        deduped_df = scratch.keep(deduped_df)
        path_nodes_df = checkpoint(_build_leaf_paths(deduped_df.drop("content")))
        selected_df = scratch.keep(
            path_nodes_df.drop("score", "is_root").join(
                _select_top_paths(path_nodes_df, branches), ["tree", "leaf_id"]
            )
        )
    return _render_conversations(
        selected_df.join(
            deduped_df.select("tree", "message_id", "content"), ["tree", "message_id"]
        ),
        template,
    )


def parse_conversations(
    conversations_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Recover the original ``turns`` (role, text) and the ``loss_text`` from ``formatted`` and ``loss_spans``."""
    turn_start, role_end, turn_end = map(re.escape, template.controls[:3])
    turn_pattern = literal(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
    roles_expr, texts_expr = (
        f"regexp_extract_all(formatted, {turn_pattern}, {group})" for group in (1, 2)
    )
    turn_expr = f"struct({template.unescape('who')} AS role, {template.unescape('what')} AS text)"
    # UTF-32 is fixed-width, so spans are located without a scan. Prepending a byte order mark preserves one in the text.
    span_bytes_expr = "concat(X'0000FEFF', substr(wide, 4 * span.start + 1, 4 * (span.end - span.start)))"
    span_text_expr = template.unescape(f"decode({span_bytes_expr}, 'UTF-32')")
    loss_text_expr = f"array_join(transform(loss_spans, span -> {span_text_expr}), '')"
    return with_columns(
        conversations_df,
        turns=f"zip_with({roles_expr}, {texts_expr}, (who, what) -> {turn_expr})",
        loss_text=let("wide", "encode(formatted, 'UTF-32')", loss_text_expr),
    )


def _build_leaf_paths(edges_df: DataFrame) -> DataFrame:
    """Pair each leaf with itself and each of its ancestors, along with their distance from the leaf.

    Uses pointer jumping: each self-join doubles the distance covered. Internal nodes keep only their farthest known
    ancestor, so a chain of n messages costs n rows in each of log n joins.
    """
    parent_lookup_df = edges_df.selectExpr(
        "tree", "message_id AS parent_id", "true AS has_parent"
    )
    reply_lookup_df = edges_df.selectExpr(
        "tree", "parent_id AS message_id", "true AS has_reply"
    ).distinct()
    nodes_df = edges_df.join(parent_lookup_df, ["tree", "parent_id"], "left").join(
        reply_lookup_df, ["tree", "message_id"], "left"
    )
    nodes_df = checkpoint(
        with_columns(
            nodes_df, is_root="has_parent IS NULL", is_leaf="has_reply IS NULL"
        )
    )
    # The largest tree size bounds the path length, which also guarantees termination on cycles.
    max_tree_size = (
        aggregate(nodes_df, ["tree"], "count(*) AS n")
        .selectExpr("coalesce(max(n), 0)")
        .first()[0]
    )

    ancestors_df = nodes_df.filter("NOT is_root").selectExpr(
        "tree",
        "message_id AS origin",
        "is_leaf",
        "parent_id AS ancestor",
        "1L AS distance",
    )
    hops = 1
    while (
        hops < max_tree_size - 1
        and not (frontier_df := ancestors_df.filter(f"distance = {hops}")).isEmpty()
    ):
        jumps_df = frontier_df.selectExpr(
            "tree", "origin AS ancestor", "ancestor AS further"
        )
        extended_df = ancestors_df.join(jumps_df, ["tree", "ancestor"]).selectExpr(
            "tree",
            "origin",
            "is_leaf",
            "further AS ancestor",
            f"distance + {hops} AS distance",
        )
        ancestors_df = checkpoint(extended_df.union(ancestors_df.filter("is_leaf")))
        hops = 2 * hops

    leaves_df = nodes_df.filter("is_leaf").selectExpr(
        "tree", "message_id AS leaf_id", "message_id", "0L AS distance"
    )
    path_nodes_df = leaves_df.union(
        ancestors_df.filter("is_leaf").select("tree", "origin", "ancestor", "distance")
    )
    return path_nodes_df.join(
        nodes_df.select("tree", "message_id", "score", "is_root"),
        ["tree", "message_id"],
    )


def _select_top_paths(path_nodes_df: DataFrame, branches: int) -> DataFrame:
    """Return the top-ranked complete paths of each tree. Spark applies the limit map-side, before the shuffle."""
    agg_exprs = (
        "round(avg(score), 9) AS score",
        "count(*) AS length",
        "bool_or(is_root) AS complete",
    )
    paths_df = aggregate(path_nodes_df, ["tree", "leaf_id"], *agg_exprs).filter(
        "complete"
    )
    rank_expr = "row_number() OVER (PARTITION BY tree ORDER BY score DESC, length DESC, leaf_id) AS branch_rank"
    return paths_df.selectExpr("tree", "leaf_id", "score", rank_expr).filter(
        f"branch_rank <= {branches}"
    )


def _render_conversations(
    path_nodes_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    header_expr = f"{literal(template.turn_start)} || {template.escape('content.role')} || {literal(template.role_end)}"
    turns_df = with_columns(
        path_nodes_df,
        head=header_expr,
        body=template.escape("content.text"),
        trained=f"content.role = {literal(template.trained_role)}",
    )
    suffix_len = len(template.turn_end)
    window_spec = "OVER (PARTITION BY tree, leaf_id ORDER BY distance DESC ROWS UNBOUNDED PRECEDING)"
    offsets_df = with_columns(
        turns_df,
        stop=f"sum(length(head) + length(body) + {suffix_len}) {window_spec} - {suffix_len}",
    )
    turns_expr = f"sort_array(collect_list(struct(stop, head || body || {literal(template.turn_end)} AS turn)))"
    conversations_df = aggregate(
        offsets_df,
        ["tree", "leaf_id", "branch_rank", "score"],
        f"array_join({turns_expr}.turn, '') AS formatted",
        "sort_array(collect_list(IF(trained, struct(stop - length(body) AS start, stop AS end), NULL))) AS loss_spans",
    )
    return conversations_df.select(
        "tree.conv_id", "branch_rank", "leaf_id", "score", "formatted", "loss_spans"
    )
