r"""Format conversations of typed content parts as training text with a loss mask.

A turn is written as ``<turn>role<body>parts</turn>`` and a newline, with a newline between its
parts. An attachment becomes the placeholder ``<image>``, ``<audio>`` or ``<document>``. Control
strings in a role or text are escaped by inserting a backslash after the ``<``, in addition to any
already there. For example, ``</turn>`` becomes ``<\/turn>``. All other text is unchanged.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagelake.llm.arrays import sizes_to_bounds, build_list_array, parent_indices
from pagelake.llm.conversations import split_by_length
from pagelake.llm.token_counts import WordPieceCounter

# The fields of a content part. Which of them are used depends on its type.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}

TURN_OPEN = "<turn>"
BODY_OPEN = "<body>"
TURN_CLOSE = "</turn>\n"
_MARKERS_PER_TURN = 3
_CONTROL_SUFFIX_PATTERN = r"(\\*+(?:/?turn|body|image|audio|document)>)"
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string"
)
_DIGESTS_PER_BATCH = 4096


def escape(text: Column) -> Column:
    """Escape the control strings in ``text``. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), "<" + _CONTROL_SUFFIX_PATTERN, r"<\\$1"
    )


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\" + _CONTROL_SUFFIX_PATTERN, "<$1")


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of the given type. Omitted fields are null."""
    fields = {"type": F.lit(part_type), **fields}
    return F.struct(
        *(
            F.lit(fields.get(name)).cast(dtype).alias(name)
            for name, dtype in PART_FIELDS.items()
        )
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders each type of part as an output fragment. Override a method for another encoder.

    An attachment's ``tokens`` is the number of tokens its placeholder expands to. An attachment of
    unknown size counts as a single tile, second or page.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 768

    def visit(self, part: Column) -> Column:
        """Dispatch on part type. An unknown type is a document if it has a ``uri``, else text."""
        part_type = part["type"]
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(
                (part_type == "document") | part["uri"].isNotNull(),
                self.visit_document(part),
            )
            .otherwise(self.visit_text(part))
        )

    def visit_text(self, part: Column) -> Column:
        """Render the text with control strings escaped."""
        return output_fragment("text", escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        """Render an image placeholder, counting tokens for the tiles that cover the image."""
        columns, rows = (
            _ceil_at_least_one(part[dim] / self.tile_pixels)
            for dim in ("width", "height")
        )
        return output_fragment(
            "image",
            F.lit("<image>"),
            part["uri"],
            columns * rows * self.tokens_per_tile,
        )

    def visit_audio(self, part: Column) -> Column:
        """Render an audio placeholder, counting tokens for the duration in seconds, rounded up."""
        tokens = _ceil_at_least_one(part["seconds"]) * self.tokens_per_second
        return output_fragment("audio", F.lit("<audio>"), part["uri"], tokens)

    def visit_document(self, part: Column) -> Column:
        """Render a document placeholder, counting tokens per page."""
        tokens = _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        return output_fragment("document", F.lit("<document>"), part["uri"], tokens)


def output_fragment(
    fragment_type: str,
    text: Column,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build a fragment of the formatted text. A non-null ``tokens`` marks it as an attachment."""
    return F.struct(
        text.alias("text"),
        F.lit(fragment_type).alias("type"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("bigint").alias("tokens"),
    )


def format_conversations(
    turns: DataFrame,
    counter: WordPieceCounter,
    visitor: PartVisitor = PartVisitor(),
    *,
    trained_role: str = "assistant",
    turns_per_segment: int = 128,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``; other columns are ignored.

    Returns one row per ``conv_id`` and ``segment`` of up to ``turns_per_segment`` turns. Most
    conversations fit in one segment. Very long ones are distributed across tasks regardless of turn
    numbering, and concatenating their segments in order gives the full text.

    - ``formatted`` is the text, and ``loss_spans`` locates the text parts of ``trained_role``;
    - ``attachments`` has the ``type``, ``uri`` and ``tokens`` of each placeholder, in order;
    - ``expanded_tokens`` sums role and text tokens from ``counter``, one token per marker, and
      attachment tokens.

    ``start`` and the exclusive ``end`` are code point offsets within the segment. A null role, text
    or ``parts`` is treated as empty. No rows are dropped: ties on turn number are broken by role
    and content, null turn numbers sort first, and rows with a null ``conv_id`` form one
    conversation.
    """
    role, fragments = F.col("role"), F.col("pieces")
    rendered_turns = turns.select(
        "conv_id",
        "turn",
        escape(role).alias("role"),
        F.transform(F.coalesce("parts", F.array()), lambda p: visitor.visit(p)).alias(
            "pieces"
        ),
    )
    role_and_text = F.concat_ws(
        " ", role, F.filter(fragments, lambda f: f["tokens"].isNull())["text"]
    )
    tokens = F.aggregate(
        F.array_compact(fragments["tokens"]),
        counter.counts(role_and_text)["n_tokens"] + _MARKERS_PER_TURN,
        lambda acc, x: acc + x,
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("turn", "role", "pieces")))
    short_df, long_df = split_by_length(
        rendered_turns, ["turn", "role", "pieces"], turns_per_segment
    )
    segments = (
        (
            short_df
            if long_df is None
            else short_df.union(long_df.select(short_df.columns))
        )
        .withColumn("tokens", tokens)
        .groupBy("conv_id", "segment")
        .agg(sorted_turns.alias("turns"), F.sum("tokens").alias("expanded_tokens"))
        .withColumn(
            "pieces",
            F.flatten(
                F.transform("turns", lambda t: _wrap_turn_with_markers(t, trained_role))
            ),
        )
        .withColumn("pieces", _with_offsets(fragments))
    )

    def select_fields(structs: Column, *names: str) -> Column:
        return F.transform(
            structs, lambda s: F.struct(*(s[name].alias(name) for name in names))
        )

    attachments = F.filter(fragments, lambda f: f["tokens"].isNotNull())
    return segments.select(
        "conv_id",
        "segment",
        F.array_join(fragments["text"], "").alias("formatted"),
        select_fields(
            F.filter(fragments, lambda f: f["trained"]), "start", "end"
        ).alias("loss_spans"),
        select_fields(attachments, "type", "uri", "tokens", "start", "end").alias(
            "attachments"
        ),
        "expanded_tokens",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        fields = F.split(F.substr(turn, F.lit(len(TURN_OPEN) + 1)), BODY_OPEN, 2)
        return F.struct(
            unescape(fields[0]).alias("role"), unescape(fields[1]).alias("text")
        )

    return F.transform(
        F.filter(F.split(formatted, TURN_CLOSE), lambda turn: turn != ""), parse_turn
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(formatted.substr(s["start"] + 1, s["end"] - s["start"])),
        ),
        "",
    )


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse the output of :func:`format_conversations` into one audit row per ``conv_id``.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` characters in the loss spans. ``formatted_chars``,
    ``n_attachments`` and ``expanded_tokens`` are totals. SHA-256 is sequential, so the segments of
    a conversation stream through one task, which holds only one batch in memory at a time.
    """
    formatted = F.col("formatted")
    turns = F.col("turns")
    lines = F.transform(
        turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    metrics = {
        "formatted_chars": F.length(formatted),
        "n_attachments": F.size("attachments"),
        "expanded_tokens": F.col("expanded_tokens"),
    }
    parsed_segments = segments.withColumn("turns", parse_turns(formatted)).select(
        "conv_id",
        "segment",
        F.array_join(lines, "").alias("transcript"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
        F.size(turns).alias("n_turns"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    ddl = ", ".join([_DIGEST_SCHEMA, *(f"{name} bigint" for name in metrics)])
    schema = StructType([segments.schema["conv_id"], *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)
    sum_cols = ("n_turns", *metrics)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        digests = (
            {"conv_id": conv_id, **_digest_conversation(conv_segments, sum_cols)}
            for conv_id, conv_segments in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    sorted_segments = parsed_segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_segments.mapInArrow(digest_partition, schema)


def _digest_conversation(segments: Iterator[dict], sum_cols: tuple[str, ...]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys((*sum_cols, "loss_chars"), 0)
    for segment in segments:
        turns_hash.update(segment["transcript"].encode())
        loss_hash.update(segment["trained"].encode())
        totals["loss_chars"] += len(segment["trained"])
        for name in sum_cols:
            totals[name] += segment[name]
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value), F.lit(1))


def _wrap_turn_with_markers(turn: Column, trained_role: str) -> Column:
    """Wrap a turn's fragments in markers and flag those in the loss mask as ``trained``."""

    def build_markup(text: Column | str) -> Column:
        return F.array(output_fragment("markup", F.lit(text)))

    def prepend_separator(fragment: Column, index: Column) -> Column:
        return F.when(index == 0, F.array(fragment)).otherwise(
            F.array_append(build_markup("\n"), fragment)
        )

    fragments = F.concat(
        build_markup(F.concat(F.lit(TURN_OPEN), turn["role"], F.lit(BODY_OPEN))),
        F.flatten(F.transform(turn["pieces"], prepend_separator)),
        build_markup(TURN_CLOSE),
    )
    is_trained = turn["role"] == trained_role
    return F.transform(
        fragments, lambda f: f.withField("trained", is_trained & (f["type"] == "text"))
    )


def _with_offsets(fragments: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def running_sums(lengths: pa.Array) -> pa.Array:
        bounds = sizes_to_bounds(pc.list_value_length(lengths).to_numpy())
        prefix_sums = sizes_to_bounds(lengths.flatten().to_numpy())
        row_indices = parent_indices(bounds)
        return build_list_array(
            row_indices,
            len(lengths),
            prefix_sums[1:] - prefix_sums[bounds[row_indices]],
        )

    return F.zip_with(
        fragments,
        running_sums(F.transform(fragments["text"], lambda text: F.length(text))),
        lambda f, end: f.withField("start", end - F.length(f["text"])).withField(
            "end", end
        ),
    )
