"""A small source dataset consisting mostly of edge cases.

All data is synthetic, and the invalid values and malformed lines are intentional.
"""

import random
from datetime import date, datetime, timedelta

from admart.feeds import PLATFORMS
from tests.data import (
    FEEDS_BY_PLATFORM,
    make_ad_row,
    make_delivery,
    make_csv_header,
    make_csv_line,
    report,
)

NAMES = (
    "Brand Search Core",
    "brand-search_core",
    "Video RETARGET Push",
    ' Café, "Crème" \\ 🎉 ',
    "Line\nbreak\r\nand\rmore",
    "#1 Market Research",
    "Распродажа 2024",
    "ＳＡＬＥ",
    "---",
    "",
    "NULL",
    None,
)
IDS = (
    ("a-b", "c"),
    ("a", "b-c"),
    ("a", "g"),
    ("a ", "g"),
    ("A", "g"),
    ("007", "g"),
    ("7", ""),
)
FIRST_DAY = date(2024, 11, 20)


def rows() -> list[dict]:
    """Generate daily rows across a year end with gaps, renames, duplicates, nulls and bad values."""
    rng = random.Random(7)
    records = []
    for platform in PLATFORMS:
        for campaign_id, ad_group_id in IDS:
            name = rng.choice(NAMES)
            has_conversions = rng.random() < 0.7
            for offset in range(rng.randrange(25), rng.randrange(45, 85)):
                if rng.random() < 0.03:
                    name = rng.choice(NAMES)
                if (
                    rng.random() < 0.08
                    or offset == 30
                    or (ad_group_id == "c" and 35 < offset < 41)
                ):
                    continue
                row = make_ad_row(
                    platform,
                    FIRST_DAY + timedelta(offset),
                    campaign_id,
                    ad_group_id,
                    name,
                )
                row = _inject_invalid_values(
                    row | _generate_measures(rng, has_conversions), rng
                )
                records += [row] * rng.choices((1, 2, 3), (94, 5, 1))[0]
    records += [
        make_ad_row("tiktok", "2024-02-29", "leap", spend=0),
        make_ad_row("google", "2025-06-01", spend=None),
    ]
    records += [
        make_ad_row("facebook", "2024-12-24", "copied", frequency=zero)
        for zero in (0.0, -0.0)
    ] * 200
    records += [{"platform": platform} for platform in PLATFORMS] * 2
    rng.shuffle(records)
    return records


def _generate_measures(rng: random.Random, has_conversions: bool) -> dict:
    impressions = rng.choice((0, 40, 1000, 1000, 5000))
    clicks = rng.randrange(impressions // 10 + 1)
    video_counts = sorted(
        (rng.randrange(impressions + 1) for _ in range(5)), reverse=True
    )
    video_columns = (
        "video_views",
        "video_watch_25",
        "video_watch_50",
        "video_watch_75",
        "video_watch_100",
    )
    return {
        "impressions": impressions,
        "clicks": clicks,
        "spend": rng.choice(("0.1", "0.3", "33.3333", "100", "100", "300", "2500")),
        "conversions": rng.randrange(clicks // 4 + 1) if has_conversions else 0,
        "conversion_value": rng.choice((None, "0", "19.99", "640")),
        "reach": impressions // rng.choice((1, 2, 3, 9)),
        "frequency": rng.choice((1.0, 2.0, 3.0)),
        "engagement_rate": rng.random(),
        "ctr": clicks / (impressions or 1),
        "avg_cpc": rng.random(),
        "quality_score": rng.choice((None, 1, 5, 10)),
        "search_impression_share": rng.choice((0.0, 0.25, 0.8, 1.0)),
        "likes": rng.randrange(30),
        "shares": rng.randrange(5),
        "comments": rng.choice((None, 3)),
        **dict(zip(video_columns, video_counts)),
    }


def _inject_invalid_values(row: dict, rng: random.Random) -> dict:
    """Select the columns of the row's platform, occasionally making one value null or invalid."""
    feed = FEEDS_BY_PLATFORM[row["platform"]]
    row = {name: row.get(name) for name in ("platform", *feed.raw_names)}
    if rng.random() > 0.2:
        return row
    name = rng.choice(list(feed.raw_names))
    invalid_by_type = {
        "date": [],
        "string": [],
        "double": [float("nan"), float("inf"), -0.0, -0.5, 42.0],
    }
    invalid_values = invalid_by_type.get(
        feed.columns[feed.raw_names[name]], [0, -3, -3000, 11, 10**9]
    )
    return row | {name: rng.choice([None, *invalid_values])}


def generate_revisions(raw_rows: list[dict]) -> list[dict]:
    """Generate revisions of known and unknown days, with ties, early timestamps and duplicates."""
    rng = random.Random(11)
    revision_ids = iter(rng.sample(range(10_000), 2000))
    revisions = []
    for row in rng.sample(raw_rows, 150):
        if rng.random() < 0.2:
            row = row | rng.choice(
                ({"campaign_id": "new"}, {"ad_date": date(2025, 4, 30)})
            )
        day_start = datetime.combine(
            row.get("ad_date") or FIRST_DAY, datetime.min.time()
        )
        for _ in range(rng.choice((1, 1, 2, 5))):
            received_at = day_start + timedelta(days=rng.choice((-1, 2, 2, 4, 12, 70)))
            revised_row = rng.choice(
                (row, _inject_invalid_values(row | _generate_measures(rng, True), rng))
            )
            revision = revised_row | {
                "revision_id": next(revision_ids),
                "received_at": received_at,
            }
            revisions += [revision] * rng.choice((1, 1, 1, 2))
    rng.shuffle(revisions)
    return revisions


def deliveries() -> list[dict]:
    """Build files with varied headers, line endings, quoting, malformed records and redeliveries."""
    valid_lines = [
        make_csv_line(campaign_name='"Say ""hi"", then \\"'),
        make_csv_line(ad_group_id='"NULL"', spend="null"),
    ]
    invalid_lines = [
        make_csv_line(clicks="12.5"),
        make_csv_line(clicks="9223372036854775808"),
        make_csv_line(clicks=" 7"),
        make_csv_line(spend="$4.10"),
        make_csv_line(spend='"1,200"'),
        make_csv_line(spend="100000000000000"),
        make_csv_line(ad_date="2023-02-29"),
        make_csv_line(ad_date="2024-3-4"),
        make_csv_line(campaign_name='"left open'),
        make_csv_line() + ",extra",
        "2024-03-04,short",
        " ",
        make_csv_header(),
    ]
    contents = [
        report(*valid_lines),
        "\ufeff"
        + report(*valid_lines, "", make_csv_line(ad_date="")).replace("\n", "\r\n"),
        report(
            make_csv_line(campaign_name="  padded  ", clicks="-9223372036854775808")
        ).rstrip(),
        "",
        "\ufeff",
        make_csv_header(),
        "\n" + make_csv_line(),
        f"{make_csv_header().upper()}\n{make_csv_line()}",
        f"{make_csv_header()},currency,currency\n{make_csv_line()},USD,EUR",
        '"cost","date",clicks \n1.5,2024-03-05,3\n2,,',
        *[
            report(valid_lines[0], invalid_line, valid_lines[1])
            for invalid_line in invalid_lines
        ],
    ]
    files = [
        make_delivery(file_id, content) for file_id, content in enumerate(contents)
    ]
    files += [
        make_delivery(100, report(*valid_lines), name="0.csv", at="2024-03-06"),
        make_delivery(
            101, report(make_csv_line(spend="7")), name="0.csv", at="2024-03-06"
        ),
        make_delivery(102, report(*valid_lines), platform="Google"),
        make_delivery(
            103, report(*valid_lines), platform="google ", at="2024-03-07 23:59:59"
        ),
        make_delivery(
            104,
            report(make_csv_line("facebook"), platform="facebook"),
            "facebook",
            name="0.csv",
        ),
        make_delivery(
            105,
            report(make_csv_line("tiktok", likes='"3"'), platform="tiktok"),
            "tiktok",
        ),
        make_delivery(106, report(*valid_lines), platform="tiktok"),
    ]
    return files
