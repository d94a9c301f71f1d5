"""Render low-ASR reports as rows that are ready to be emailed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trunkline.functions.clock import format_iso_minute
from trunkline.functions.measures import format_percent
from trunkline.operators.routes.asr import LOW_ASR_THRESHOLD

# User-facing text, in the wording that report recipients are used to.
SUBJECT_TEMPLATE = "Monitor SIP - %s - ASR abaixo de %s"
TITLE_TEMPLATE = "Relatório Monitoramento SIP - %s"
CAPTION_TEMPLATE = "Rotas com ASR abaixo de %s"
NO_ALERTS_TEMPLATE = "Nenhuma rota com ASR abaixo de %s"
TABLE_HEADERS = ("Rota", "Total", "Completas", "ASR", "SIP")

_HTML_TEMPLATE = (
    '<!DOCTYPE html><html lang="pt-BR"><head><meta charset="utf-8"></head><body>'
    f'<h1>{TITLE_TEMPLATE}</h1><p>Data: %s</p><table border="1" cellpadding="6"><caption>{CAPTION_TEMPLATE}</caption>'
    f"<thead><tr><th>{'</th><th>'.join(TABLE_HEADERS)}</th></tr></thead><tbody>%s</tbody></table></body></html>"
)


def _escape_angle_brackets(text: Column | str) -> Column:
    """Escape angle brackets. Ampersands are left as is because route names already contain HTML entities."""
    return F.replace(
        F.replace(text, F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;")
    )


def _render_table_row(cells: Column) -> Column:
    return F.format_string(
        "<tr><td>%s</td></tr>",
        F.array_join(F.transform(cells, _escape_angle_brackets), "</td><td>"),
    )


def render_server_report(
    recipients: DataFrame,
    flagged_routes: DataFrame,
    keys: Sequence[str],
    threshold: float = LOW_ASR_THRESHOLD,
) -> DataFrame:
    """Add ``subject``, ``report_rows`` and ``html`` to each row of ``recipients``.

    ``recipients`` must have ``keys``, ``server`` and ``reported_at``. Each report lists the matching
    ``flagged_routes`` by descending ASR, or states that there are none. The collected list is small: it is
    a subset of one server's routes in one period, all of which the server itself shows on a single page.
    """
    threshold_text = f"{threshold:g}%"
    cells = F.array(
        "route",
        F.expr("string(total)"),
        F.expr("string(answered)"),
        format_percent("asr", 2),
        "code_summary",
    )
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(-F.col("asr"), cells.alias("cells")))
    )
    report_rows = flagged_routes.groupBy(*keys).agg(
        sorted_rows["cells"].alias("report_rows")
    )

    no_alerts_row = F.lit(
        f'<tr><td colspan="{len(TABLE_HEADERS)}">{NO_ALERTS_TEMPLATE % threshold_text}</td></tr>'
    )
    table_body = F.coalesce(
        F.array_join(F.transform("report_rows", _render_table_row), ""), no_alerts_row
    )
    formatted_time = F.regexp_replace(
        format_iso_minute(F.col("reported_at")), r"(\d+)-(\d+)-(\d+)T", "$3/$2/$1 "
    )
    return recipients.join(report_rows, list(keys), "left").withColumns(
        {
            "subject": F.format_string(
                SUBJECT_TEMPLATE, "server", F.lit(threshold_text)
            ),
            "html": F.format_string(
                _HTML_TEMPLATE,
                _escape_angle_brackets("server"),
                formatted_time,
                F.lit(threshold_text),
                table_body,
            ),
            "report_rows": F.coalesce("report_rows", F.array()),
        }
    )
