"""Random inputs sampled from small pools of edge cases, so ties, nulls and duplicates are common.

All data is synthetic, and the malformed pages and strings are intentional.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.builders import day, make_page, make_property_response

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    " padded ",
    'a "quoted", text',
    "back\\slash\\",
    "two\nlines\r\nand\rmore\n",
    "\ttab",
    "null",
    "#hash",
    "\N{THAI CHARACTER NO NU}\N{GRINNING FACE}\N{LINE SEPARATOR}",
]
TIMES = [
    None,
    "",
    " ",
    "2024",
    "2024-02-31",
    "04/17/2024",
    "2024-03-01",
    "2024-03-01T00:00:00Z",
    "2024-03-01T07:00:00+07:00",
    " 2024-03-01 00:30:00 ",
    "2024-03-01T01:00:00.0000009Z",
    "2024-03-01T01:30:00.000001Z",
    "2024-03-31T20:00:00-05:30",
    "2024-03-31T23:59:59.999999Z",
    "2024-06-15T12:00:00Z",
    "2025-01-01T00:00:00Z",
    "1969-12-31T23:59:59.5Z",
]
NUMBERS = [
    None,
    "",
    " ",
    "0",
    "12",
    " 12 ",
    "-3.5",
    "+.5",
    "2.5e4",
    "5e-7",
    "3e45",
    "$9",
    "NaN",
]
STAGES = [
    None,
    "",
    "prospect",
    "demo",
    "Demo",
    "contract",
    "closedwon",
    "closedwon",
    "closedlost",
]
PIPELINES = [None, "", "default", "default", "Default"]
EMAILS = [
    None,
    "",
    "a@x.example",
    " A@X.example ",
    "b@x.example",
    "c@y.example",
    "a@b@c",
    "@x",
]
PHONES = [
    None,
    "n/a",
    "123 456",
    "+999 (000) 000-1",
    "9990000001",
    "999-000-0002",
    "9990000003",
]
COMPANIES = [
    None,
    " ",
    "ab",
    "abc",
    "Orvel Works",
    " orvel works",
    "Orvel Work",
    "Orvell Works",
]
NAMES = [
    None,
    "",
    "amount",
    "Amount",
    "email",
    "closedate",
    "flag",
    "a.b",
    "calc_a",
    "calc_b",
]
FORMULAS = [
    None,
    None,
    "",
    "calc_a * 2",
    "calc_b+calc_a",
    "max(amount, gone)",
    "Amount.a",
]
FLAGS = [None, False, False, False, True]
ACCOUNTS = [1, 2, 3]
DEAL_IDS = [None, "7", "7", "7", "7", "07", *map(str, range(8, 24))]
CONTACT_IDS = [None, *map(str, range(95, 125))]

DEAL_VALUES = {
    "amount": NUMBERS,
    "Amount": NUMBERS,
    "closedate": TIMES,
    "createdate": TIMES,
    "days_to_close": NUMBERS,
    "dealname": TEXTS,
    "dealstage": STAGES,
    "dealtype": [None, "", "new"],
    "description": TEXTS,
    "pipeline": PIPELINES,
    "flag": ["true", "false", "True"],
    "a.b": TEXTS,
}
CONTACT_VALUES = {
    "firstname": TEXTS,
    "lastname": TEXTS,
    "email": EMAILS,
    "phone": PHONES,
    "company": COMPANIES,
    "Company": COMPANIES,
    "hs_marketable_status": [None, "true", " TRUE ", "false", "maybe"],
    "lastmodifieddate": TIMES,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table."""
    generator = _RandomDataGenerator(seed)
    return {
        "deal_pages": generator.with_copies(generator.pages(DEAL_IDS, DEAL_VALUES)),
        "contact_pages": generator.with_copies(
            generator.pages(CONTACT_IDS, CONTACT_VALUES)
        ),
        "deal_updates": generator.with_copies(generator.feed(DEAL_IDS, DEAL_VALUES)),
        "contact_updates": generator.with_copies(
            generator.feed(CONTACT_IDS, CONTACT_VALUES)
        ),
        "deal_documents": [
            generator.document(document_id) for document_id in range(40)
        ],
        "deals_staging": [
            generator.staged_row(staged_no)
            for staged_no in generator.sample(range(1000), 160)
        ],
        "deals_final": [generator.final_row(str(deal_id)) for deal_id in range(3, 18)],
        "property_responses": generator.with_copies(
            [generator.definitions(n) for n in range(40)]
        ),
        "custom_schemas": [
            {"object_type_id": "2-1", "account_id": 1, "name": 'cars, "used"'},
            {"object_type_id": "007", "account_id": 2, "name": "agents"},
            {"object_type_id": "2-9", "account_id": 9, "name": "unused"},
        ],
    }


class _RandomDataGenerator(random.Random):
    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def spoil(self, text: str, chance: float) -> str | None:
        malformed = [
            None,
            "",
            "{}",
            "[]",
            "<html>",
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
        ]
        return self.choice(malformed) if self.random() < chance else text

    def links(self) -> dict | None:
        entries = [
            {
                "id": self.choice([*CONTACT_IDS, "0"]),
                "type": self.choice([None, "billing", "Boss"]),
            }
            for _ in range(self.randrange(8))
        ]
        return self.choice(
            [None, {"contacts": None}, *[{"contacts": {"results": entries}}] * 4]
        )

    def record(self, ids: list, value_pools: dict[str, list]) -> dict:
        properties = {
            key: self.choice(value_pools[key])
            for key in value_pools
            if self.random() < 0.85
        }
        fields = {
            "archived": self.choice(FLAGS),
            "archived_at": self.choice(TIMES),
            "associations": self.links(),
            "created_at": self.choice(TIMES),
            "id": self.choice(ids),
            "object_write_trace_id": self.choice(TEXTS),
            "properties": self.choice([None, {}, *[properties] * 12]),
            "updated_at": self.choice(TIMES),
        }
        return {name: value for name, value in fields.items() if self.random() < 0.95}

    def pages(self, ids: list, value_pools: dict[str, list]) -> list[dict]:
        pages = []
        for extract_no in range(18):
            page_count = self.randint(1, 4)
            for page_no in range(page_count + self.choice([0, 0, 1])):
                records = [
                    self.record(ids, value_pools)
                    for _ in range(self.choice([0, 2, 5, 7]))
                ]
                is_last = page_no >= page_count - 1
                page = make_page(
                    page_no, records, is_last, extract_no % 3, f"e{extract_no // 3}"
                )
                page["landed_at"] += timedelta(hours=self.randrange(48), microseconds=1)
                page["body"] = self.spoil(page["body"], chance=0.08)
                if self.random() < 0.05:
                    page["after_cursor"] = self.choice([None, "", "elsewhere"])
                if self.random() < 0.95:
                    pages.append(page)
        return pages

    def feed(self, ids: list, value_pools: dict[str, list]) -> list[dict]:
        return [
            {
                **self.record(ids, value_pools),
                "associations": self.spoil(json.dumps(self.links()), chance=0.2),
                "delivery_no": delivery_no,
                "account_id": self.choice(ACCOUNTS),
                "received_at": day(self.choice([0.99, 1, 15, 31.99])),
            }
            for delivery_no in range(-20, 140)
        ]

    def document(self, document_id: int) -> dict:
        content = json.dumps(self.record(DEAL_IDS, DEAL_VALUES), indent=2)
        return {
            "document_id": document_id,
            "saved_at": day(1),
            "content": self.spoil(content, 0.3),
        }

    def final_row(self, deal_id: str | None) -> dict:
        return {
            "id": deal_id,
            "dealname": self.choice(TEXTS[:4]),
            "amount": self.choice(
                [None, 0, 12, Decimal("-3.5"), Decimal("98765432109.876543")]
            ),
            "pipeline": self.choice(PIPELINES),
            "updated_at": day(
                self.choice([None, -100, 0.99, 1, 1, 2, 31.99, 32, 70, 107.5])
            ),
        }

    def staged_row(self, staged_no: int) -> dict:
        history = {
            name: [
                {
                    "value": self.choice(TEXTS),
                    "timestamp": self.choice(TIMES),
                    "source_type": name,
                }
                for _ in range(self.randrange(4))
            ]
            for name in self.sample(["amount", "Amount", "a.b"], 2)
        }
        string_cols = (
            "closedate",
            "days_to_close",
            "dealstage",
            "dealtype",
            "description",
        )
        return {
            **self.final_row(self.choice(DEAL_IDS)),
            **{name: self.choice(DEAL_VALUES[name]) for name in string_cols},
            "staged_no": staged_no,
            "loaded_at": day(100 + self.randrange(12) + 0.9),
            "archived": self.choice(FLAGS),
            "createdate": day(self.choice([None, 0.99, 200])),
            "associations": self.spoil(json.dumps(self.links()), chance=0.2),
            "properties_with_history": self.spoil(json.dumps(history), chance=0.4),
        }

    def definitions(self, response_id: int) -> dict:
        entries = [
            {
                "name": self.choice(NAMES),
                "label": self.choice(TEXTS[:3]),
                "description": self.choice(TEXTS),
                "type": self.choice(
                    [None, "number", "bool", "date", "enumeration", "string"]
                ),
                "calculation_formula": self.choice(FORMULAS),
                "has_unique_value": self.choice([None, False, True]),
                "created_at": self.choice(TIMES),
                "archived": self.choice(FLAGS),
                "options": self.choice(
                    [None, [], [None], [{"value": "12"}, {"label": "none"}]]
                ),
            }
            for _ in range(self.choice([0, 6, 9, 12]))
        ]
        object_type = self.choice(
            ["deals", "deals", "contacts", "contacts", "tickets", "2-1", "007"]
        )
        null_entries = self.choice([[], [], [None]])
        return make_property_response(
            *entries,
            *null_entries,
            object_type=object_type,
            number=response_id,
            account=self.choice(ACCOUNTS),
        )
