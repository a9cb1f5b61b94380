"""Format conversations as training text with loss spans, and parse the formatted text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from firmline.llm.chat_template import ChatTemplate, Escaper
from firmline.llm.frames import floor_div, with_running_sums

TURNS_PER_PART = 256

MARKERS = {"begin": "<turn>", "says": "<says>", "end": "</turn>"}
TAGGED_SOURCE = (
    "{% for message in messages %}"
    "{{ begin }}{{ message.role }}{{ says }}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.content }}{% endgeneration %}"
    "{% else %}{{ message.content }}{% endif %}"
    "{{ end }}\n"
    "{% endfor %}"
    "{% if add_generation_prompt %}{{ begin + 'assistant' + says }}{% endif %}"
)

_TAGGED_TURN = re.compile("{begin}(.*?){says}(.*?){end}\n".format(**MARKERS), re.DOTALL)
_PARTS_SCHEMA = "conv_id long, first_turn long, text string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 256


def build_tagged_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build the default template: `<turn>role<says>text</turn>` plus a newline, with loss on assistant content."""
    constants = {**MARKERS, "add_generation_prompt": add_generation_prompt}
    return ChatTemplate(TAGGED_SOURCE, list(MARKERS.values()), constants)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as `conv_id`, `first_turn`, `text` and `loss_spans`.

    A conversation with turn numbers in [0, `turns_per_part`) produces one row. Longer ones are split into parts of at
    most that many turns, rendered by separate tasks. Concatenating the parts in `first_turn` order gives the full text.
    Spans are zero-based code point offsets within their own row, with an exclusive `end`.

    Null roles and texts become empty strings. Null turns sort last, and ties are broken by role and text. Duplicate
    rows are all rendered, null ids form one conversation, and other columns are ignored.
    """
    template = template or build_tagged_template()
    filled_cols = [F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    block = floor_div(F.col("turn").cast("decimal(20, 0)"), turns_per_part)
    df = turns.select(
        F.col("conv_id").cast("long"), "turn", *filled_cols, block.alias("block")
    )
    numbered_df = with_running_sums(
        df,
        {"turns": F.lit(1)},
        key=["conv_id"],
        block=F.col("block"),
        order=["turn", "role", "text"],
    )
    # Numbering already co-located each block in one partition, so the text does not need a second shuffle.
    sorted_df = numbered_df.select(
        "conv_id", "block", "turns_total", "turns_before", "role", "text"
    )
    sorted_df = sorted_df.sortWithinPartitions("conv_id", "turns_before")

    def render_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (conv_id, _, total), group in groupby(rows, itemgetter(0, 1, 2)):
            for part in batched((row[3:] for row in group), turns_per_part):
                first_turn = part[0][0]
                yield conv_id, first_turn, *template.render(
                    [(role, text) for _, role, text in part], first_turn, total
                )

    return _map_partitions(sorted_df, render_partition, _PARTS_SCHEMA)


def compute_conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute digests of conversations in the default format, to verify that formatting was lossless.

    Returns, per `conv_id`: `n_turns`; `turns_sha256` over each turn's newline-terminated role and text; `loss_chars`
    and `loss_sha256` of the unescaped text in the loss spans; and `formatted_chars`. SHA-256 is sequential, so all
    parts of a conversation stream through one task, which holds one batch in memory at a time.
    """

    def hash_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            n_chars = 0
            for _, text, spans in parts:
                turns = parse_tagged(text)
                loss_text = "".join(
                    Escaper.unescape(text[span["start"] : span["end"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns = n_turns + len(turns)
                loss_chars = loss_chars + len(loss_text)
                n_chars = n_chars + len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return _map_partitions(
        sorted_df.select("conv_id", "text", "loss_spans"),
        hash_partition,
        _DIGESTS_SCHEMA,
    )


def parse_tagged(text: str) -> list[tuple[str, str]]:
    """Parse text in the default format into unescaped (role, content) pairs."""
    return [
        (Escaper.unescape(role), Escaper.unescape(content))
        for role, content in _TAGGED_TURN.findall(text)
    ]


def _map_partitions(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Stream each partition through `func`, which consumes and yields tuples. Data is transferred in Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    row_type = to_arrow_type(schema)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *batch.slice(start, _ROWS_PER_BATCH).to_pydict().values()
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(func(iter_rows(batches)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    return df.mapInArrow(process_batches, schema)
