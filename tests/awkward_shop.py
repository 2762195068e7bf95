"""Generate a small shop dataset dominated by ties, boundary values, nulls, duplicates and malformed values.

All names, phone numbers and corrupted payloads are synthetic test data.
"""

import json
import random

from storepulse.functions.times import DAY, HOUR, MINUTE, SECOND
from storepulse.plans.messages import EVENT_FIELDS, LAUNCH_FIELDS
from tests.support import (
    cells,
    change,
    from_epoch_millis,
    to_epoch_millis,
    format_timestamp,
)

# Daylight saving time starts in New York seven hours after this timestamp.
MIDNIGHT = to_epoch_millis("2024-03-10 00:00:00")

DEVICES = ["hot"] * 5 + ["m1", "m1", "M1", "m1 ", "", "1", "𠮷", "￮", None]
ACCOUNTS = ["1", "1", "2", "3", "10", "", "𠮷", "￮", None]
PRODUCTS = ["1", "1", "2", "3", "10", "7", "17", "", None]
EVENT_TYPES = (
    ["coupon"] * 14
    + ["clickItem"] * 2
    + ["addCart"] * 3
    + ["COUPON", "clickItem ", "addFavor", None]
)
AMOUNTS = [
    "1",
    "2.5",
    "0.10",
    "-3.07",
    "0",
    "999999999999.99",
    "1.234",
    " 5",
    "5\n",
    "1e2",
    "５",
    ".5",
    "",
    None,
]
QUANTITIES = [
    "1",
    "1",
    "2",
    "03",
    "0",
    "999999999",
    "1000000000",
    "-1",
    "2.0",
    "two",
    "",
    None,
]
PRODUCT_NAMES = [
    "Red Phone",
    "red  PHONE case",
    "Crème 100%",
    "CRÈME_tea",
    "红色新款手机",
    "红色 壶",
    "a.*b",
    "",
    None,
]
PHONE_NUMBERS = [
    "10012345678",
    "+86 100-1234-5678",
    "10099995678",
    "0010012345678",
    "12345",
    "１００１２３４５６７８",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-3-10 01:00:00",
    "2024-03-10T01:00:00",
    "2024-03-",
    None,
]
BIRTHDAYS = [
    "2004-04-06",
    "2004-04-07",
    "1993-04-09",
    "1993-04-10",
    "2031-06-01",
    "2001-02-30",
    "1990-1-1",
    None,
]
STATUSES = ["unpaid"] * 5 + ["paid", "paid", "shipped", "cancelled", "Paid", None]
VERSIONS = ["4.9.1", "4.10.0", "4.09.1", "4.10.0-beta", "4.9", "", None]
INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "[]",
    "17",
    "null",
    '"event"',
    '{"mid":"m1"',
    '{"mid":"m1"} x',
    '[{"mid":"m1"}]',
]
KEYWORDS = [
    None,
    "",
    " \t",
    "red",
    "PHONE\tred",
    "crème",
    "creme",
    "%",
    "_",
    ".*",
    "红色",
    "红色手机",
    "nothing",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all raw tables. Logs and feeds are unordered; messages are sorted by arrival time."""
    return _ShopDataGenerator(seed).tables()


class _ShopDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        orders = [self.order(str(index)) for index in range(90)]
        order_lines = [self.line(str(index), orders) for index in range(320)]
        return {
            "raw_logs": [self.request(index) for index in range(400)],
            "change_feed": self.delivered(self.change_feed()),
            "topic_messages": self.messages(),
            "startup_logs": self.delivered(
                [self.launch(self.sparse(n), far=True) for n in range(200)]
            ),
            "event_logs": self.delivered(
                [self.event(self.sparse(n)) for n in range(700)]
            ),
            "order_info": self.delivered(orders),
            "order_detail": self.delivered(order_lines),
            "user_info": [
                self.user(user_id) for user_id in ("1", "2", "3", "", "𠮷", "￮", "idle")
            ],
            "sku_info": [self.product(sku) for sku in ("1", "2", "3", "7", "17", "")],
            "device_reviews": [
                self.verdict(mid) for mid in ("hot", "m1", "M1", "", "1", "never seen")
            ],
            "provinces": [
                {"province_id": str(n), "province_name": f"Province {n}"}
                for n in (1, 2, 3)
            ],
            "search_requests": [self.search(index) for index in range(60)],
            "sku_titles": [
                {"title_id": n, "title": name}
                for n, name in enumerate(PRODUCT_NAMES * 5)
            ],
            "search_words": [
                {"word_id": n, "word": word} for n, word in enumerate(KEYWORDS)
            ],
        }

    def delivered(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 10
        )
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def sparse(self, index: int) -> int:
        """Map an index to a monotonically increasing ID, with both small and very large gaps."""
        return (index // 40 << 44) + (index // 5 << 22) + index

    def moment(self, far: bool = False) -> int:
        days = self.choice(
            [-40, -15, -8, -7, -6, -1, 0, 0, 1, 7] if far else [-1, 0, 0, 0, 1]
        )
        offset = self.choice([0, 0, 0, 30 * MINUTE, 7 * HOUR])
        return MIDNIGHT + days * DAY + offset + self.randrange(-4, 5) * 75 * SECOND

    def log(self, log_id: int, far: bool) -> dict:
        device = {
            "mid": self.choice(DEVICES),
            "uid": self.choice(ACCOUNTS),
            "app_id": "app",
        }
        context = {
            "area": self.choice(["north", "North", None]),
            "os": self.choice(["ios", "", None]),
        }
        return {
            "log_id": log_id,
            **device,
            **context,
            "ts": self.moment(far) + self.choice([0, 0, 0, -1, 1]),
        }

    def launch(self, log_id: int, far: bool = False) -> dict:
        channel = self.choice(["store", "spring_event", "", None])
        return {
            **self.log(log_id, far),
            "log_type": "startup",
            "channel": channel,
            "app_version": self.choice(VERSIONS),
        }

    def event(self, log_id: int) -> dict:
        pages = {
            "page_id": self.choice(["1", "2", "10", "", None]),
            "next_page_id": self.choice(["1", "2", "9", None]),
        }
        action = {
            "event_id": self.choice(EVENT_TYPES),
            "item_id": self.choice(PRODUCTS),
        }
        return {
            **self.log(log_id, False),
            "log_type": self.choice(["event", "event", "Event", None]),
            **action,
            **pages,
        }

    def log_payload(self, log: dict, ts: object) -> str | None:
        if self.random() < 0.06:
            return self.choice(INVALID_PAYLOADS)
        fields = [
            (name, log[column])
            for name, column in (LAUNCH_FIELDS | EVENT_FIELDS).items()
            if column in log
        ]
        fields += [
            ("ts", ts),
            self.choice(
                [
                    ("net", {"ts": 1, "bars": [1.5]}),
                    ("debug", True),
                    ("tags", []),
                    ("MID", 1),
                ]
            ),
        ]
        payload = {
            name: (
                int(value)
                if str(value).isdecimal() and name != "ts" and self.random() < 0.4
                else value
            )
            for name, value in self.sample(fields, len(fields))
            if value is not None or self.random() < 0.5
        }
        return json.dumps(
            payload,
            ensure_ascii=self.random() < 0.5,
            indent=self.choice([None, None, 1]),
        )

    def request(self, request_id: int) -> dict:
        log = self.launch(request_id) if self.random() < 0.3 else self.event(request_id)
        payload = self.log_payload(log, self.choice([None, None, 5, "soon"]))
        return {
            "request_id": request_id,
            "received_at": from_epoch_millis(log["ts"], self.choice([0, 999])),
            "payload": payload,
        }

    def order(self, order_id: str | None) -> dict:
        created_ms = self.moment()
        return {
            "id": order_id,
            "user_id": self.choice(ACCOUNTS),
            "province_id": self.choice(["1", "1", "2", "99", "", None]),
            "consignee": self.choice(["Ann Example", "𠮷棋", " x", "", None]),
            "consignee_tel": self.choice(PHONE_NUMBERS),
            "order_status": self.choice(STATUSES),
            "total_amount": self.choice(AMOUNTS),
            "create_time": (
                format_timestamp(created_ms)
                if self.random() < 0.85
                else self.choice(INVALID_TIMESTAMPS)
            ),
            "expire_time": self.choice(
                [format_timestamp(created_ms + 30 * MINUTE)] * 4
                + [format_timestamp(created_ms + 9 * DAY), "later"]
            ),
            "parent_order_id": self.choice(
                [None, "", "lost", order_id] + [str(self.randrange(90))] * 8
            ),
            "change_ts": from_epoch_millis(created_ms, self.choice([0, 0, 500])),
        }

    def line(self, line_id: str | None, orders: list[dict]) -> dict:
        order = self.choice(orders)
        offset = self.choice(
            [0, 0, SECOND, -SECOND, 30 * MINUTE, -30 * MINUTE, 31 * MINUTE, -DAY]
        )
        change_ts = from_epoch_millis(
            int(order["change_ts"].timestamp()) * SECOND + offset,
            self.choice([0, 0, 500, 501, 1000]),
        )
        order_id = (
            order["id"] if self.random() < 0.9 else self.choice(["lost", "", None])
        )
        product = {
            "sku_id": self.choice(PRODUCTS),
            "sku_name": self.choice(PRODUCT_NAMES),
        }
        price = {
            "order_price": self.choice(AMOUNTS),
            "sku_num": self.choice(QUANTITIES),
        }
        return {
            "id": line_id,
            "order_id": order_id,
            **product,
            **price,
            "change_ts": change_ts,
        }

    def clashing_rows(self) -> list[tuple[str, dict]]:
        """Generate orders and order lines with many duplicate IDs and conflicting values."""
        orders = [
            self.order(self.choice([str(self.randrange(50))] * 15 + [None]))
            for _ in range(70)
        ]
        order_lines = [
            self.line(self.choice([str(self.randrange(200))] * 15 + [None]), orders)
            for _ in range(220)
        ]
        return [("order_info", order) for order in orders] + [
            ("order_detail", line) for line in order_lines
        ]

    def messages(self) -> list[dict]:
        messages = [("elsewhere", from_epoch_millis(MIDNIGHT), "{}")]
        for index in range(600):
            topic, log = (
                ("topic_startup", self.launch(index))
                if index % 4 == 0
                else ("topic_event", self.event(index))
            )
            if topic == "topic_startup" and self.random() < 0.3:
                log["mid"] = f"new{self.randrange(6)}"
            ts = (
                log["ts"]
                if self.random() < 0.93
                else self.choice([None, str(log["ts"]), 1.5, 2**63])
            )
            messages.append(
                (
                    topic,
                    from_epoch_millis(log["ts"] + self.choice([0, 5, HOUR, 40 * HOUR])),
                    self.log_payload(log, ts),
                )
            )
        for table, row in self.clashing_rows():
            change_ts = row.pop("change_ts")
            messages.append(
                (
                    f"topic_{table}",
                    change_ts,
                    json.dumps(row) if self.random() < 0.95 else json.dumps(row)[:-9],
                )
            )
        sorted_messages = sorted(
            self.delivered(messages), key=lambda message: message[1]
        )
        return [
            {
                "message_id": self.sparse(index),
                "topic": topic,
                "broker_ts": broker_ts,
                "payload": payload,
            }
            for index, (topic, broker_ts, payload) in enumerate(sorted_messages)
        ]

    def change_feed(self) -> list[dict]:
        changes = [(table, "INSERT", row) for table, row in self.clashing_rows()]
        for _ in range(160):
            event_type = self.choice(["UPDATE"] * 5 + ["DELETE", "ALTER", None])
            changes.append(
                ("order_info", event_type, self.order(str(self.randrange(70))))
            )
        for _ in range(70):
            user = {
                **self.user(self.choice(ACCOUNTS)),
                "change_ts": from_epoch_millis(self.moment()),
            }
            changes.append(
                (
                    "user_info",
                    self.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]),
                    user,
                )
            )
        self.shuffle(changes)
        return [
            self.entry(self.sparse(index), *details)
            for index, details in enumerate(changes)
        ]

    def entry(
        self, entry_id: int, table: str, event_type: str | None, row: dict
    ) -> dict:
        change_ts = row.pop("change_ts")
        row_image = self.choice(
            [
                [],
                [],
                cells(id="overridden"),
                [None, {"col_name": None, "col_value": "x"}],
                cells(gift=""),
            ]
        )
        row_image = row_image + cells(
            **{name: value for name, value in row.items() if self.random() < 0.98}
        )
        modified_image = cells(**{**row, "order_status": "shipped", "user_level": "9"})
        row_images = self.choice(
            [[row_image]] * 9
            + [[None, row_image], [row_image, modified_image], [[]], [], None]
        )
        overrides = self.choice(
            [{}] * 25
            + [{"db_name": "staging"}, {"db_name": None}, {"entry_type": "HEARTBEAT"}]
        )
        return {
            **change(entry_id, table, event_type, 0),
            "change_ts": change_ts,
            "row_data": row_images,
            **overrides,
        }

    def user(self, user_id: str | None) -> dict:
        demographics = {
            "birthday": self.choice(BIRTHDAYS),
            "gender": self.choice(["M", "F", "F", "f", "", None]),
        }
        return {
            "id": user_id,
            "user_level": self.choice(["1", "1", "2", None]),
            **demographics,
        }

    def product(self, sku_id: str) -> dict:
        categories = {
            f"sku_category{level}_id": self.choice(["a", "a", "b", None])
            for level in (1, 2, 3)
        }
        return {
            "sku_id": sku_id,
            "sku_name": self.choice(PRODUCT_NAMES),
            "sku_tm_id": self.choice(["x", "y", None]),
            **categories,
        }

    def verdict(self, mid: str) -> dict:
        reviewed_at = from_epoch_millis(MIDNIGHT + self.choice([5, 12]) * DAY)
        return {
            "mid": mid,
            "reviewed_at": reviewed_at,
            "is_abuse": self.choice([True, True, False, None]),
        }

    def search(self, search_id: int) -> dict:
        pagination = {
            "start_page": self.choice([1, 1, 2, 3, 0, 2**31 - 1, None]),
            "page_size": self.choice([2, 5, 100, 0, None]),
        }
        search_date = self.choice(
            ["2024-03-10"] * 5 + ["2024-03-09", "2023-01-01", "2024-3-10", "", None]
        )
        return {
            "search_id": search_id,
            "search_date": search_date,
            "keyword": self.choice(KEYWORDS),
            **pagination,
        }
