"""Small input datasets for tests. All data is synthetic, including malformed files and pages."""

import csv
import io
import random
from datetime import timedelta

from tests.support import make_card, day, make_listing_page, make_posting

KEYS = [None, None, "", "hot", "hot", "hot", "HOT", *"abcdefghij"]
COMPANIES = [
    *(None, "", "N/A", " n/a", "B_C", "C", "💰" * 255),
    *("Acme", "Acme", "Acme", "ACME ", "CÔNG TY TNHH\N{NO-BREAK SPACE} Acme Co., Ltd."),
]
TITLES = [
    None,
    "",
    "N/A",
    "---",
    "A",
    "A_B",
    "\tSr Tester",
    "THỰC TẬP Sinh PHP ",
    "50% [Remote] C++ dev",
    "Senior Java Developer Payments",
    "payments developer, java (senior)",
    "Senior Java Developer Payments Remote",
    "Senior Java Developer Payments Remote English",
    "Senior Java Developer Remote English",
    'Lead "iOS"\nEngineer',
]
SALARIES = [
    *(
        None,
        "",
        "N/A",
        "Paid in USD",
        "- 900 USD",
        "1 USD",
        "2 USD",
        "1 - 2 USD",
        "2 - 1 usd",
    ),
    *(
        "70,000 - 140,000 USD",
        "1.5k - 2k USD",
        "900 – 1,200 USD",
        "20 - 30 triệu",
        "Up to 900$",
    ),
    *("2147483647 - 2147483647 USD", "99999999999 USD", "１２５０ USD"),
]
SKILLS = [
    *(
        None,
        "",
        "N/A",
        " N/A ",
        ", ,",
        "N/A,Go",
        "-, .",
        "\tGo,go",
        "Node.js, NodeJS,nodejs",
    ),
    *["Go, SQL, Ｚ, 💰, Docker, Go", "Go,SQL ,Docker"] * 3,
]
# Covers gaps of exactly a week and just over a week, a DST transition, and a month with no runs.
RUN_DAY_OFFSETS = [0, 0.25, 7.25, 14.25 + 1e-9, 20.999999, 21, 62.1, 125, 150, 160]

RULES = [
    (1, "mode", 5, "Remote", "[REMOTE]", False),
    (2, "mode", 5, "Remote", "[remote]", False),
    (3, "mode", 1, "Part", "50%", True),
    (4, "mode", 1, "Never", "_ava", False),
    (5, "stage", 9, "Other", "", True),
    (6, "stage", -1, "Student", "THỰC TẬP", False),
    (7, "stage", 2, "Senior", "senior ", True),
    (8, "it's ${odd}", 0, "\\", '"ios"\n', False),
]


def awkward_tables() -> dict[str, list[tuple]]:
    """Build tables from random combinations of edge cases that the generated data may lack."""
    rng = random.Random(7)

    def sample_fields() -> list:
        return [
            rng.choice(values) for values in (KEYS, TITLES, COMPANIES, SALARIES, SKILLS)
        ]

    def make_csv_body(column_indices: list[int]) -> bytes:
        header = ["job_hash", "job_title", "company", "salary", "skills"]
        rows = [
            header,
            *(sample_fields() for _ in range(12)),
            ["long", "", "", "9" * 101, ""],
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows(
            [row[index] for index in column_indices] for row in rows
        )
        return buffer.getvalue().encode()

    timestamps = [None, day(-5), day(21), day(999)]
    postings = [
        (3 * n - 9, *sample_fields(), rng.choice(timestamps)) for n in range(150)
    ]
    postings[::3] = [
        (job_id, f"own{job_id}", *rest) for job_id, _, *rest in postings[::3]
    ]
    cards = [
        (
            day(run),
            2 * n - 4,
            *sample_fields(),
            day(run) + timedelta(days=rng.choice([-0.1, 0, 0, 9])),
        )
        for run in RUN_DAY_OFFSETS
        for n in range(25)
    ]
    cards += [
        *cards[::7],
        (day(21), 99, "long", "T" * 256, None, "9" * 101, None, day(21)),
    ]
    return {
        "raw_jobs": postings,
        "scraped_jobs": cards,
        "title_rules": RULES,
        "role_labels": [
            (n, rng.choice(["Backend Engineer", "Cook"])) for n in range(0, 200, 2)
        ],
        "crawl_pages": [
            (
                day(0),
                1,
                "u",
                200,
                make_listing_page("PHP Dev", "", "PHP Dev", salary="1 - 2"),
            ),
            (day(0), 2, "u", 500, make_listing_page("On an error page")),
            (
                day(0),
                4,
                "u",
                200,
                make_listing_page("PHP Dev", "R&amp;D&nbsp;", salary="3"),
            ),
            (day(0), 5, "u", 200, ""),
            (day(0), 6, "u", 200, make_listing_page("After the end")),
            (day(0.5), 1, "u", None, None),
            (day(1), 1, "u", 200, make_listing_page("In a rejected run", "T" * 256)),
            (
                day(62.1),
                9,
                "u",
                200,
                "<H3 CLASS=imt-3>UX</h3><a class=itag></a><a class=itag>C",
            ),
            (day(62.1), 2**62, "u", 200, make_listing_page("PHP Dev", salary="7 - 8")),
        ],
        "lake_files": [
            ("raw/jobs_20250127_000000.csv", day(30), make_csv_body([0, 1, 2, 3, 4])),
            (
                "raw/x/jobs_20250127_000000.csv",
                day(22),
                b"\xef\xbb\xbf" + make_csv_body([4, 3, 0]),
            ),
            ("raw/jobs_20250309_023000.csv", day(70), make_csv_body([1, 2, 3, 3, 4])),
            ("raw/jobs_20251301_000000.csv", day(1), make_csv_body([0, 1, 2, 3, 4])),
            ("raw/header only.csv", day(2), b'"job_hash,salary",x'),
            ("raw/empty.csv", day(2), b""),
            ("raw/surplus.csv", day(2), b"job_hash\na,"),
            ("raw/open.csv", day(2), b'job_hash\n"a'),
            ("raw/latin.csv", day(2), b"job_hash\n\xe9"),
            ("data/raw/B.csv", day(2), make_csv_body([1, 2, 3, 4])),
            ("data/raw/a.csv", day(1), make_csv_body([0, 1, 2, 3, 4])),
            ("data/raw/old/a.csv", day(2), make_csv_body([0, 3])),
        ],
    }


def patterned_tables() -> dict[str, list[tuple]]:
    """Build tables where the title predicts role, salary and skills, plus some edge-case rows."""
    rng = random.Random(11)
    postings = awkward_tables()["raw_jobs"][:30]
    labels = [(-1, "No such posting")]
    cards = []
    for job_id in range(100, 800):
        role_id, (level, multiplier) = job_id % 14, rng.choice(
            [("Junior", 1), ("Senior", 3)]
        )
        skills = ", ".join(
            f"Tool {role_id}{suffix}" for suffix in rng.sample("abcd", 3)
        )
        salary = int((300 + 60 * role_id) * multiplier * rng.uniform(0.9, 1.1))
        fields = (
            f"k{job_id}",
            f"{level} Trade{role_id} Expert",
            "Acme",
            f"{salary} USD",
            skills,
        )
        postings.append(make_posting(job_id, *fields))
        labels.append((job_id, f"Role {role_id if job_id % 31 else 0}"))
        week = int((job_id - 100) ** 0.5 / 2.65)
        cards.append(make_card(7 * week, job_id, *fields))
    cards += [
        make_card(0, 1, None, None, None),
        make_card(7, 1, "", skills="Gone, N/A"),
    ] * 2
    return {"raw_jobs": postings, "role_labels": labels, "scraped_jobs": cards}
