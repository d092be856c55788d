"""Generate small input tables of edge-case values. All rows are synthetic, and many are deliberately malformed."""

import csv
import io
import json
import random
from datetime import UTC, datetime, timedelta

from reelyard.schemas import DOUBLE, METADATA, TEXT, UPCOMING

START = datetime(2016, 11, 1, 23, 30, tzinfo=UTC)

TITLES = [f"Film {n}" for n in range(60)] + [
    "The Velm",
    "the velm",
    "A Ré",
    "A Re\u0301",
    'Say "no", Ø',
    "𝔘 ß",
    "～",
]
NAMES = [
    None,
    "",
    " ",
    "None",
    "Ann Lee",
    "ann lee",
    "Ann Lee\xa0",
    "Bo, Jr.",
    "Çağ",
    "Ыва",
    "𝔘",
    "～",
    "a\\",
    "x\ny",
]
TAGS = [
    None,
    "",
    "(none)",
    "Drama",
    "Drama|Drama",
    "Comedy|Drama",
    "|Drama| War|",
    "drama",
    "War |\xa0War",
]
INTEGERS = [
    None,
    "",
    "0",
    "-7",
    "+12",
    "007",
    " 98\xa0",
    "98.0",
    "5,000",
    "N/A",
    "２",
    "1e3",
    "2147483648",
    "9" * 19,
    "1\n",
]
DECIMALS = [
    None,
    "",
    "7.5",
    "7.",
    ".5",
    "-1.25",
    ".",
    "1.2.3",
    "NaN",
    "8",
    "1,85",
    " 6.1\x1f",
]
LIKES = [
    None,
    "",
    "0",
    "812",
    "812",
    "43K",
    "8.5K",
    "1,234",
    "1M",
    "43k",
    "K",
    " 5",
    "5\n",
    "9" * 12 + "K",
    "9" * 13,
]
MONEY = [
    None,
    "",
    " ,",
    "$1.5",
    " $4,200 ",
    "€30",
    "AAA 100",
    "BBB\xa0100",
    "aaa 5",
    "XYZ 5",
    "AAA",
    "n/a",
    "CCC" + "9" * 18,
]
RUNTIMES = [
    None,
    "",
    " ",
    "2h 49min",
    "2h",
    "169 min",
    "1,440 min",
    "90",
    "45 min (with intro)",
    "h",
    "1h min",
    "99999999h",
]
RATIOS = [
    None,
    "",
    "2.35 : 1",
    "16:9",
    "1.85 wide",
    "1,85",
    "wide",
    ":",
    "a 1.2.3",
    "-2:1",
    "about .5",
]

PAGE_PARTS = [
    '<div class="title_wrapper"><h1 itemprop="name">{title}&nbsp;<span id="titleYear">(<a>{n}</a>)</span> </h1></div>',
    "<DIV CLASS=title_wrapper><H1><b>bold</b>{title}</H1></DIV>",
    '<div class="title_wrapper wide"><h1 itemprop=name> {title} <i>&amp; more</i></h1></div>',
    "<script>if (a < b) s = '<div class=\"title_wrapper\"><h1>decoy</h1></div>'</script>",
    '<p><!-- <span itemprop="ratingValue">0.0</span> --></p>',
    '<span itemprop="ratingValue">7.{n}</span><span\nitemprop=ratingCount> 1,{n} </span>',
    '<span><a href="externalreviews">{n} critic</a><a href="reviews?a>b">2,238 user</a></span>',
    '<span><a href="reviews"> 5 user</a></span>',
    '<div><meta itemprop="contentRating">A{n}<br/>\n<span>&middot;<b>x</b></span><meta itemprop=contentRating>B</div>',
    "<div><h4>Budget:</h4> AAA {n},000 <span>(approx.)</span><h4>Budget: again</h4>$5</div>",
    "<div><H4><b>Gross:</b></H4>1</div><div><h4>Gross:</h4>&euro;{n} & 1 < 2</div>",
    "<div><h4>Aspect Ratio:</h4>\xa0<span> </span><i> 1.{n} : 1</i></div>",
    '<div itemprop="genre"><div itemprop="genre"><a> Drama<a>War</a>&#x41;ction</a></div></p></div>',
    '<div id="titleDetails"><div><a href="?country=x&language=y">Both</a></div><a href="country">No</a></div>',
    '<a href="?colors=1"><span itemprop="keywords">key {n}</span>Color</a><time itemprop=duration>\n2h {n}min\n</time>',
    '<span itemprop="director"><a><span>No Link</span></a><a href="/name/nm000000{n}/"><span>Second</span></a></span>',
    '<table class="cast_list">{cast}</table>',
    '<table class="cast_list"><tbody>{cast}</tbody></table>',
    "<ul><li>open<li>tags</ul><span/>",
]
CAST_CELLS = [
    '<a href="/name/nm000000{n}/"><span class="itemprop">Actor {n}</span></a>',
    '<a href="/name/nm0000001/"><span class="itemprop"> Busy </span></a>',
    '<a href="/name/nm000000{n}/">no name tag</a>',
    '<a href="/name/unlisted/"><span class="itemprop">Nobody</span></a>',
]
LIKE_COUNTER_TEMPLATES = [
    '<div id="u_0_2"><span>{likes} fans</span><span>1 more</span></div>',
    "<p ID=u_0_2><i><span><b><u>{likes} fans</u></b></span></i>",
    '<div id="u_0_2"><span><b>{likes}</b> fans</span></div>',
    '<div id="u_0_2"><span>{likes}<br></span></div>',
    '<div id="u_0_2">hidden</div><div id="u_0_2"><span>{likes} fans</span></div>',
    '<span id="u_0_2">{likes}<span></span></span>',
    '<div id="u_0_2"><span>{likes}&nbsp;fans so far',
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice
    records = [_random_record(rng) for _ in range(90)]
    widgets = [_random_widget(rng, widget_id) for widget_id in range(150)]
    catalog_titles = [
        None,
        "Velm, The (2001)",
        " FILM 1 (2000)\xa0",
        "Ré, A (2002)",
        "RÉ, A (2001)",
        "(1999)",
        "X (199)",
    ]
    site_ids = [None, "", "x1", "-3", "9" * 19, " 7\xa0", "0000007"]
    return {
        "movies": [
            (n, choice(catalog_titles + [f"Film {n} (2001)"] * 3), choice(TAGS))
            for n in range(-1, 80)
        ],
        "links": [(n, choice(site_ids + [f"{n:07d}"] * 20)) for n in range(5, 85)],
        "ratings": [_random_rating(rng) for _ in range(900)]
        + [(1, 7, 2.0, None), (1, 7, 3.0, None), (2, 83, 0.5, START)] * 2,
        "title_pages": [
            (n, _random_film_link(rng, 6), _random_timestamp(rng), _random_page(rng))
            for n in range(80)
        ],
        "like_widgets": widgets + widgets[::4],
        "crawl_records": [
            {"record_id": n, **record} for n, record in enumerate(records)
        ],
        "crawl_feed": list(enumerate(_make_feed(records))),
        "currency_rates": [
            (1, "AAA", 2.0),
            (2, "BBB", 0.57),
            (3, "CCC", 50.0),
            (4, "AAA", 0.12754),
        ],
        "movie_metadata": [
            {"line_no": n, **_random_csv_row(rng, METADATA)} for n in range(200)
        ],
        "upcoming_movies": [
            {"line_no": n, **_random_csv_row(rng, UPCOMING)} for n in range(70)
        ],
        "metadata_files": [
            (n, _random_timestamp(rng), content)
            for n, content in enumerate(_random_deliveries(rng))
        ],
    }


def _random_timestamp(rng):
    return START + timedelta(
        minutes=rng.choice([0, 0, 5, 10, 60, 61, 600]),
        microseconds=rng.choice([0, 0, 1]),
    )


def _random_rating(rng):
    year_start = datetime(2016, 1, 1, tzinfo=UTC)
    timestamp = rng.choice(
        [
            None,
            START,
            year_start,
            year_start - timedelta(microseconds=1),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
        ]
    )
    user_id = rng.choice([0, rng.randrange(4), rng.randrange(40)])
    movie_id = rng.choice([7, 7, rng.randrange(5), *rng.sample(range(-1, 75), 3)])
    return (
        user_id,
        movie_id,
        rng.choice(
            [None, *(half_stars / 2 for half_stars in range(1, 11)), 0.5 + movie_id % 5]
        ),
        timestamp,
    )


def _random_film_link(rng, num_films):
    film_id = rng.randrange(num_films)
    edge_case_links = [
        "http://films.example/find?q=1",
        f"/tt{film_id:07d}/",
        f"/tt{film_id:08d}/?x",
        f"/tt{film_id}/?x",
        f"/tt{'9' * 20}/?x",
    ]
    return rng.choice(
        edge_case_links + [f"http://films.example/title/tt{film_id:07d}/?x"] * 15
    )


def _random_csv_row(rng, schema):
    row = {}
    for field in schema:
        valid_integers = [
            str(
                rng.randrange(1999, 2004)
                if field.name == "title_year"
                else rng.randrange(5000)
            )
        ] * 40
        row[field.name] = rng.choice(
            {TEXT: NAMES, DOUBLE: DECIMALS}.get(
                field.dataType, INTEGERS + valid_integers
            )
        )
    tags = {
        name: rng.choice(TAGS) for name in ("genres", "plot_keywords") if name in row
    }
    title = rng.choice(
        [
            None,
            "\xa0",
            *(rng.choice(TITLES) + rng.choice(["", "\xa0", "\x1c"]) for _ in range(15)),
        ]
    )
    return (
        row
        | tags
        | {
            "movie_title": title,
            "movie_imdb_link": rng.choice([None] + [_random_film_link(rng, 80)] * 20),
        }
    )


def _random_record(rng):
    def random_nullable_array(values):
        return rng.choice(
            [None]
            + [[rng.choice(values) for _ in range(size)] for size in (0, 1, 1, 2, 3)]
        )

    def random_person(role):
        link = rng.choice(
            [
                None,
                "/name/nm42/",
                "/name/nm0000001/",
                *[
                    f"/name/nm{rng.randrange(num_people):07d}/"
                    for num_people in (9, 300, 300)
                ],
            ]
        )
        fields = {
            f"{role}_name": rng.choice(NAMES),
            f"{role}_link": link,
            f"{role}_facebook_likes": rng.choice(LIKES),
        }
        return rng.choice([None] + [fields] * 8)

    return {
        "movie_imdb_link": _random_film_link(rng, 60),
        "movie_title": rng.choice([None, "", "a\r\nb", *TITLES]),
        "title_year": rng.choice(INTEGERS),
        **{
            name: random_nullable_array(NAMES)
            for name in (
                "genres",
                "country",
                "language",
                "plot_keywords",
                "color",
                "content_rating",
            )
        },
        "budget": random_nullable_array(MONEY),
        "gross": random_nullable_array(MONEY),
        "imdb_score": random_nullable_array(DECIMALS),
        "duration": random_nullable_array(RUNTIMES),
        "aspect_ratio": rng.choice(RATIOS),
        **{
            name: rng.choice([None, 0, 7])
            for name in (
                "num_voted_users",
                "num_user_for_reviews",
                "num_critic_for_reviews",
            )
        },
        "cast_info": rng.choice(
            [None]
            + [
                [random_person("actor") for _ in range(size)]
                for size in (0, 1, 2, 2, 6)
            ]
        ),
        "director_info": random_person("director"),
        "num_facebook_like": rng.choice(LIKES),
    }


def _make_feed(records):
    valid = [
        json.dumps(record, ensure_ascii=bool(n % 2)) + "," * (n % 2)
        for n, record in enumerate(records[:20])
    ]
    skipped = ["[", "][", "", " ,\t]"]
    malformed = [
        valid[0][:70],
        valid[0] + "]",
        valid[0] + valid[0],
        valid[1] + valid[0],
        valid[1] + ",",
        "[" + valid[0],
        "null",
        "5",
    ]
    malformed += ["{'movie_title': 'x'}", "\xa0{}", '{"a": 1,}']
    type_mismatches = [
        '{"genres": "Drama"}',
        '{"cast_info": {}}',
        '{"director_info": []}',
        '{"genres": "[]"}',
    ]
    type_mismatches += [
        f'{{"num_voted_users": {value}}}'
        for value in ('"12"', "1.5", "12.0", "true", "[]")
    ]
    edge_cases = [
        " {} ,",
        '{"trace": {"movie_title": "x"}, "genres": null}',
        '{"genres": [1, null], "cast_info": [null, "a"]}',
    ]
    return skipped + valid + malformed + type_mismatches + edge_cases


def _random_page(rng):
    row_classes = [
        rng.choice(["odd", "odd", "even", "even", "odd guest"])
        for _ in range(rng.randrange(6))
    ]
    cells = [rng.choice(CAST_CELLS).format(n=rng.randrange(9)) for _ in row_classes]
    cast_html = "".join(
        f'<tr class="{row_class}"><td class="itemprop">{cell}</td></tr>'
        for row_class, cell in zip(row_classes, cells)
    )
    fragments = [
        template.format(
            title=rng.choice(TITLES[-9:]), n=rng.randrange(9), cast=cast_html
        )
        for template in rng.sample(PAGE_PARTS, 12)
    ]
    html = "<!DOCTYPE html><html><body>" + "\n".join(fragments)
    return rng.choice(
        [
            None,
            "",
            html[: html.index("<", len(html) // 2)],
            *[html + "</body></html>"] * 7,
        ]
    )


def _random_widget(rng, widget_id):
    entity_path = rng.choice(
        [
            "name%2Funlisted",
            "name%2Fnm0000001",
            f"name%2Fnm000000{rng.randrange(9)}",
            f"title%2Ftt000000{rng.randrange(6)}",
        ]
    )
    html = rng.choice(
        [
            None,
            "",
            *(
                template.format(likes=rng.choice(LIKES[1:]))
                for template in LIKE_COUNTER_TEMPLATES + LIKE_COUNTER_TEMPLATES[:1] * 9
            ),
        ]
    )
    return (
        widget_id,
        f"https://likes.example/widget?href=http%3A%2F%2Ffilms.example%2F{entity_path}%2F",
        _random_timestamp(rng),
        html,
    )


def _random_deliveries(rng):
    files = []
    for _ in range(12):
        header = rng.sample([*METADATA.names, "checked_by"], 27)
        buffer = io.StringIO(newline="")
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(map(rng.choice([str.upper, str.lower]), header))
        for _ in range(rng.randrange(9)):
            row = _random_csv_row(rng, METADATA) | rng.choice(
                [{}, {"movie_title": f"New {rng.randrange(5)}"}]
            )
            writer.writerow(
                [
                    row.get(name)
                    for name in (header + ["extra"])[
                        : rng.choice([0, 26, 28] + [27] * 9)
                    ]
                ]
            )
        files.append(rng.choice(["", "\ufeff"]) + buffer.getvalue())
    return files + [
        files[0],
        "",
        "\ufeff",
        "\n\nmovie_title\n",
        'movie_title\n""\n \nlast',
        '\ufeff"Movie_Title",color,COLOR\r\n"a,\r\n\r\n""b""",x"y\\,z\r\nlone\rreturn,"",\n"open,1,2\nnever,closed,3',
        'movie_title,color\nfine,"red"\ncut,"off""',
    ]
