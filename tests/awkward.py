"""Generate small random tables with frequent edge cases: ties, nulls, duplicates, cycles and malformed pages.

All content is synthetic test data, including the deliberately corrupted text.
"""

import html
import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests import builders as build

SERVERS = ["S1", "S2", "<S3>"]
ROUTES = ["A", "a", 'B, "x"', "C &amp; D", "É 📞", "\uff21"]
LABELS = [
    "200 OK",
    "Interno 2004",
    "202",
    "488 após 200",
    "486 Ocupado",
    "SIP 486",
    "503",
    "Erro 50",
    "Sem código",
]
TEXTS = [
    "",
    "NULL",
    " padded ",
    "a,b",
    'say "hi"',
    "back\\",
    "two\nlines",
    "dos\r\nlines",
    "cr\r",
    "é📞",
    '"',
    "#",
]
CLIENTS = [
    "",
    "ACME",
    "acme",
    "É",
    "📞",
    "\uff21",
    'a,"b"\\',
    *(f"client {n}" for n in range(8)),
]
TIMESTAMPS = [
    datetime(2026, 2, 27, 8),
    datetime(2026, 2, 28, 23),
    datetime(2026, 3, 1, 17),
    datetime(2026, 3, 2, 10),
]


class EdgeCaseTableGenerator:
    """Seeded test data generator. ``tables()`` returns the rows of every input table."""

    def __init__(self, seed: int):
        self.random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "call_records": self.with_copies(
                self.call(call_id) for call_id in range(500)
            ),
            "cdr_requests": [self.request(request_id) for request_id in range(70)],
            "cdr_pages": self.with_copies(
                page
                for request_id in range(5, 75)
                for page in self.cdr_pages(request_id)
            ),
            "sip_servers": [build.server(name) for name in [*SERVERS[1:], "idle"]],
            "sip_polls": [self.poll(poll_id) for poll_id in range(60)],
            "sip_pages": self.with_copies(
                page for poll_id in range(62) for page in self.sip_pages(poll_id)
            ),
            "sip_counts": self.with_copies(self.count() for _ in range(900)),
            "campaign_pages": self.with_copies(
                page for run_id in range(80) for page in self.portal_pages(run_id)
            ),
            "campaign_rows": self.with_copies(
                build.scraped_row(run_id, row_no, self.cells(), page_no)
                for run_id in range(12)
                for page_no in range(3)
                for row_no in range(9)
            ),
            "campaign_history": [
                self.campaign(campaign_id) for campaign_id in range(20, 300)
            ],
            "campaign_types": [
                {"type_id": type_id, "type_name": name}
                for type_id, name in enumerate(
                    [" Texto ", "Texto\xa0", "\tÁudio", "a  b", None, " "]
                )
            ],
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def usually(self, default, *alternatives, share=0.85):
        return default if self.random.random() < share else self.pick(*alternatives)

    def with_copies(self, rows) -> list[dict]:
        rows_with_duplicates = [
            row for row in rows for _ in range(self.usually(1, 2, 3))
        ]
        self.random.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def moment(self, step_minutes: int, num_steps: int) -> datetime:
        jitter = timedelta(seconds=self.usually(0, 0.5, -1e-6, 60, share=0.7))
        return (
            self.pick(*TIMESTAMPS)
            + timedelta(minutes=step_minutes * self.random.randrange(num_steps))
            + jitter
        )

    def call(self, call_id: int) -> dict:
        started_at = self.moment(5, 14)
        return build.call(
            call_id,
            started_at,
            device_id=self.pick(None, 0, 1, 1, 1, 2),
            server=self.pick(None, *SERVERS),
            route=self.pick(None, *ROUTES),
            caller=self.pick(None, "anonymous", "007"),
            callee=self.usually("555", None, "", "0555", share=0.6),
            sip_code=self.pick(None, 200, 200, 202, 486),
            duration_s=self.usually(
                self.pick(300, 600, 17), None, -1, 0, 3600, 90_000, share=0.7
            ),
            charge=self.pick(
                None, Decimal("0"), Decimal("-0.00001"), Decimal("9999999.99999")
            ),
            prior_call_id=self.usually(
                None,
                call_id,
                call_id + 1,
                call_id - 1,
                self.random.randrange(600),
                share=0.5,
            ),
            extra=self.pick(None, *TEXTS),
            stored_at=started_at + timedelta(minutes=self.pick(0, 15, 70, 1440)),
        )

    def request(self, request_id: int) -> dict:
        def random_date(*valid_dates):
            return self.usually(
                self.pick(*valid_dates),
                "",
                "2026-02-30",
                "2026-3-1",
                " 2026-03-01",
                "2026-03-01\n",
            )

        def random_time():
            return self.usually(
                self.pick(None, "", "08:30", "17:05:00", "23:59", "23:59:59"),
                "24:00",
                "8:30",
                "1",
            )

        return build.request(
            request_id,
            date_ini=random_date("2026-02-27", "2026-03-01"),
            date_end=random_date("2026-02-28", "2026-03-01", "2027-01-01"),
            time_ini=random_time(),
            time_end=random_time(),
            device_id=self.pick(None, 0, 1, 2, 9),
        )

    def record(self) -> dict:
        fields = {
            "call_id": self.usually(
                self.pick(str, int)(self.random.randrange(40)), None, "+1", "01", 10**30
            ),
            "started_at": self.usually(
                self.pick("2026-02-01 10:00:00", "2018-11-04 00:30:00"),
                "2026-02-30 10:00:00",
            ),
            "duration_s": self.pick(5, "5", -1, "n/d", 2**31),
            "charge": self.pick("0.123455", "-0.000005", "0,12", "10000000", 3, None),
            "extra": self.pick(None, *TEXTS),
        }
        keys = self.usually(
            list(fields), list(fields)[::-1], ["extra"], [*fields, "Extra"]
        )
        return {key: fields.get(key, True) for key in keys}

    def cdr_pages(self, request_id: int):
        total = self.pick(None, 0, 3, 4, 5, 6, 30)
        for page_no in range(4):
            body = build.envelope(
                [self.record() for _ in range(self.usually(2, 0, 1))],
                self.usually(total, 7),
            )
            bad_bodies = [
                None,
                "",
                "<html>",
                body[:-1],
                body + "x",
                f"[{body}]",
                "{}",
                '{"error":0}',
                '{"error":"0"}',
            ]
            bad_bodies += [
                json.dumps({"error": 1, "reason": "bad range"}),
                '{"error":0,"data":[null]}',
            ]
            if self.usually(True, False, share=0.93):
                status = self.usually(200, 500, None, share=0.95)
                fetched_at = self.pick(*TIMESTAMPS)
                yield build.cdr_page(
                    request_id,
                    page_no,
                    self.usually(body, *bad_bodies),
                    http_status=status,
                    fetched_at=fetched_at,
                )

    def count(self) -> dict:
        ts = self.moment(20, 8)
        route = self.pick(*ROUTES)
        return build.count(
            route,
            self.pick(*LABELS),
            self.pick(-1, 0, 1, 1, 2, 15, 19, 38, 60),
            ts,
            server=self.pick(*SERVERS),
            route_id=self.usually(route, *ROUTES, share=0.99),
            collected_at=ts
            + timedelta(minutes=self.usually(20, 30, 31, 240, share=0.7)),
        )

    def poll(self, poll_id: int) -> dict:
        names = [*ROUTES, " padded\xa0", "two\nlines", "dos\r\nlines", "&lt;b&gt;", ""]
        routes = [
            (self.pick("0", "00", "1", "2", "3", "x", ""), self.pick(*names))
            for _ in range(self.pick(0, 4, 6))
        ]
        start = TIMESTAMPS[1] + timedelta(
            minutes=10 * self.random.randrange(12), seconds=self.usually(0, 30)
        )
        return build.poll(
            poll_id,
            self.usually(
                build.route_select_html(*routes)
                + self.usually("", '<option value="3" selected>25</option>'),
                None,
            ),
            server=self.pick(*SERVERS),
            origin=self.pick("cron", "cron", "manual", "browser"),
            started_at=start + timedelta(minutes=self.pick(20, 21)),
            period_start=start,
            period_end=start + timedelta(minutes=self.usually(20, 0, -20, 60)),
            http_status=self.usually(200, None, 503),
        )

    def sip_pages(self, poll_id: int):
        labels = [*LABELS, "indispon&#237;vel", "&amp;amp;", '"q", \\']
        for route_id in self.random.sample(["0", "00", "1", "2", "3", "x"], 5):
            body = build.chart_html(
                *(
                    (self.pick(*labels), self.pick(0, 1, 15, 19, 12.9, -2))
                    for _ in range(4)
                )
            )
            variants = [
                None,
                body + "Nenhum registro",
                body + "nenhum registro",
                body.replace(", y:", " ,\xa0y:\n"),
            ]
            yield build.sip_page(
                poll_id,
                route_id,
                self.usually(body, *variants),
                fetch_error=self.usually(None, "slow"),
            )

    def cells(self) -> list[str]:
        overrides = [
            {
                "registered_at": self.pick(
                    "4/11/2018 0:30:0", "12/02/2026 08:30:00", "2026-3-1 23:59:59"
                )
            },
            {
                "registered_at": self.pick(
                    "30/02/2026 08:30:00",
                    "2026-02-12 24:00:00",
                    "2026-02-12",
                    "12/02/26 8:3:0",
                )
            },
            {
                "amount": self.pick(
                    "0.05",
                    "R$ -1,000005",
                    "R$ 10.000.000,00",
                    "R$ 1,2,3",
                    "",
                    "1e3",
                    "-R$ 1,00",
                )
            },
            {"sent": self.pick("+090", "2.480", "2147483647", "2147483648", "-1", "٣")},
            {"type_name": self.pick("texto", "Áudio", "a b", "")},
            {"client": self.pick(*CLIENTS)},
            {"status": self.pick("", "Finalizada", "Pausada")},
            {"status": "a,b", "thirteenth": 'x"'},
        ]
        campaign_id = self.usually(
            self.pick("", "0") + str(self.random.randrange(40)),
            "s/n",
            "",
            2**63,
            share=0.93,
        )
        return build.cells(campaign_id, **self.usually({}, *overrides, share=0.3))[
            : self.usually(13, 0, 1, 10)
        ]

    def portal_pages(self, run_id: int):
        first_day = datetime(2026, 2, 1) + timedelta(days=self.random.randrange(20))
        run_columns = {
            "account": self.pick("main", "../odd name"),
            "origin": self.pick(
                "daily", "daily", "backfill", "backfill", "daily_csv", "range_csv"
            ),
            "first_day": first_day,
            "last_day": first_day + timedelta(days=self.usually(1, 3), minutes=-1),
        }
        footers = [
            "<th>Total</th><td>R$&nbsp;1,50</td>",
            "<th>R$ 1</th> <td>R$ -2.000</td>",
            "<td>90</td>",
        ]
        body = None
        for page_no in range(self.pick(1, 3, 4)):
            rows = [
                [self.dressed(cell) for cell in self.cells()]
                for _ in range(self.usually(3, 0, 2, 4))
            ]
            table = build.portal_table_html(
                *rows, footers=self.random.sample(footers, self.random.randrange(4))
            )
            body = self.usually(table, body, None, "<h1>Erro</h1>", f"<!-- {table} -->")
            final_url = self.usually(
                "https://portal.example/list",
                None,
                None,
                "https://portal.example/LOGIN",
            )
            if self.usually(True, False, share=0.93):
                yield build.portal_page(
                    run_id,
                    page_no,
                    body,
                    **run_columns,
                    final_url=final_url,
                    http_status=self.usually(200, 500, None),
                )

    def dressed(self, text: str) -> str:
        html_templates = [
            "\n <b>{}</b>&nbsp;",
            '<a title="a > b">{}</a><br/>',
            "<!-- <td>x</td> -->{}",
        ]
        return self.usually("{}", *html_templates).format(html.escape(text))

    def campaign(self, campaign_id: int) -> dict:
        day = self.pick(
            datetime(2025, 11, 30),
            datetime(2026, 1, 31),
            datetime(2026, 2, 28),
            datetime(2026, 3, 1),
        )
        counts = {"file_count": 100, "sent": 90, "blacklisted": 4, "errors": 6}
        return build.campaign(
            campaign_id,
            type_id=self.pick(None, 0, 1, 4, 99),
            name=self.usually("Promo", None, *TEXTS),
            cost_center=self.pick(None, "", "CC1"),
            client=self.pick(None, *CLIENTS),
            registered_at=self.usually(
                day + timedelta(seconds=self.pick(0, 86_399.5)), None
            ),
            amount=self.usually(
                Decimal(self.pick(9, 9, 10, 3, 27, 90)), None, Decimal(0), Decimal("-9")
            ),
            status=self.usually("Finalizada", None, "", "Cancelada"),
            **{
                name: self.usually(default, None, 0, -1, 2**31 - 1)
                for name, default in counts.items()
            },
        )
