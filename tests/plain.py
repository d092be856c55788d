"""Slow, pure-Python reference implementations of logic that SQL cannot express. They share no code with the library."""

import json
import re
from collections import defaultdict
from html.parser import HTMLParser
from xml.dom.minidom import Document

from tests.helpers import run_sql, read_input_rows

VOID_ELEMENTS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
BASE_URL = "http://films.example"


class Page(HTMLParser):
    """Lenient HTML parser that collects elements and text in document order, skipping scripts, styles and comments."""

    def __init__(self, html):
        super().__init__()
        self.document = Document()
        self.open = [self.document.createElement("")]
        self.elements = []
        self.texts = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            return
        self.elements.append(
            self.open[-1].appendChild(self.document.createElement(tag))
        )
        for name, value in reversed(attrs):
            self.elements[-1].setAttribute(name, value or "")
        if tag not in VOID_ELEMENTS:
            self.open.append(self.elements[-1])

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tagName == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        parent = self.open[-1]
        if self.cdata_elem:
            return
        if self.texts and parent.lastChild is self.texts[-1]:
            self.texts[-1].data += data
        else:
            self.texts.append(parent.appendChild(self.document.createTextNode(data)))

    def text_in(self, *chain):
        return [
            text.data
            for text in self.texts
            if matches_selector_chain(text.parentNode, chain)
        ]

    def hrefs_of(self, *chain):
        return [
            a.getAttribute("href")
            for a in self.elements
            if matches_selector_chain(a, chain) and a.hasAttribute("href")
        ]

    def text_after(self, predicate):
        following_siblings = set()
        for anchor in filter(predicate, self.elements):
            siblings = anchor.parentNode.childNodes
            following_siblings.update(siblings[siblings.index(anchor) + 1 :])
        return [
            text.data
            for text in self.texts
            if following_siblings.intersection(get_self_and_ancestors(text))
        ]

    def content_of(self, element):
        return "".join(
            text.data for text in self.texts if element in get_self_and_ancestors(text)
        )


def get_self_and_ancestors(node):
    return [node, *get_self_and_ancestors(node.parentNode)] if node is not None else []


def tag(name=None, href="", **attributes):
    return lambda element: (
        name in (None, element.tagName)
        and href in element.getAttribute("href")
        and all(
            element.getAttribute(key.rstrip("_")) == value
            for key, value in attributes.items()
        )
    )


def make_heading_matcher(label):
    return lambda element: element.tagName == "h4" and label in next(
        (node.data for node in element.childNodes if node.nodeType == node.TEXT_NODE),
        "",
    )


def matches_selector_chain(element, chain):
    return not chain or (
        element is not None
        and chain[-1](element)
        and matches_selector_chain(element.parentNode, chain[:-1])
    )


def first(values):
    return next(iter(values), None)


def find_id(link, prefix):
    return first(re.findall(prefix + "[0-9]{7,}", link or ""))


def count(text):
    digits = (text or "").strip().replace(",", "")
    return (
        int(digits) if re.fullmatch("[0-9]+", digits) and int(digits) < 2**31 else None
    )


def parse_page_record(url, html, likes):
    page = Page(html)

    def build_credit(role, name, href):
        return {
            f"{role}_name": name,
            f"{role}_link": BASE_URL + href,
            f"{role}_facebook_likes": likes.get(find_id(href, "nm")),
        }

    def get_review_count(href):
        return count(
            (first(page.text_in(tag("span"), tag("a", href))) or "").split(" ")[0]
        )

    cast = []
    for row_class in ("odd", "even"):
        anchor = [
            tag("table", class_="cast_list"),
            tag("tr", class_=row_class),
            tag("td", class_="itemprop"),
            tag("a"),
        ]
        names = page.text_in(*anchor, tag("span", class_="itemprop"))
        cast += [
            build_credit("actor", name, href)
            for name, href in zip(names, page.hrefs_of(*anchor))
        ]
    anchor = [tag("span", itemprop="director"), tag("a")]
    director = first(zip(page.text_in(*anchor, tag("span")), page.hrefs_of(*anchor)))
    details = [tag("div", id="titleDetails"), tag("div")]
    return {
        "movie_imdb_link": url,
        "movie_title": first(
            page.text_in(tag("div", class_="title_wrapper"), tag("h1"))
        ),
        "title_year": first(page.text_in(tag(id="titleYear"), tag("a"))),
        "genres": page.text_in(
            lambda a: a.tagName == "a"
            and any(map(tag("div", itemprop="genre"), get_self_and_ancestors(a)))
        ),
        "country": page.text_in(*details, tag("a", "country")),
        "language": page.text_in(*details, tag("a", "language")),
        "plot_keywords": page.text_in(tag("a"), tag("span", itemprop="keywords")),
        "color": page.text_in(tag("a", "colors=")),
        "budget": page.text_after(make_heading_matcher("Budget:")),
        "gross": page.text_after(make_heading_matcher("Gross:")),
        "imdb_score": page.text_in(tag("span", itemprop="ratingValue")),
        "num_voted_users": count(
            first(page.text_in(tag("span", itemprop="ratingCount")))
        ),
        "duration": page.text_in(tag("time", itemprop="duration")),
        "aspect_ratio": first(
            filter(
                None,
                map(str.strip, page.text_after(make_heading_matcher("Aspect Ratio:"))),
            )
        )
        or "",
        "content_rating": page.text_after(tag("meta", itemprop="contentRating")),
        "num_user_for_reviews": get_review_count("reviews"),
        "num_critic_for_reviews": get_review_count("externalreviews"),
        "cast_info": cast,
        "director_info": director and build_credit("director", *director),
        "num_facebook_like": likes.get(find_id(url, "tt")),
    }


def parse_like_count(text):
    return (
        int(text.replace("K", "000"))
        if re.fullmatch("[0-9]{1,12}K?", text or "")
        else 0
    )


def read_unique_widgets(inputs):
    """Return the parsed widgets, deduplicated and sorted by fetch time and widget ID."""
    widgets_by_key = {}
    for row in read_input_rows(inputs, "like_widgets"):
        counter = first(filter(tag(id="u_0_2"), Page(row["html"] or "").elements))
        node = counter and first(counter.getElementsByTagName("span"))
        while node is not None and node.nodeType != node.TEXT_NODE:
            node = node.firstChild if len(node.childNodes) == 1 else None
        text = None if node is None else node.data.split(" ")[0]
        widgets_by_key[row["fetched_at"], row["widget_id"]] = {
            "widget_id": row["widget_id"],
            "entity_id": find_id(row["url"], "(?:tt|nm)"),
            "fetched_at": row["fetched_at"],
            "likes_text": text,
            "likes": None if text is None else parse_like_count(text),
        }
    return [widgets_by_key[key] for key in sorted(widgets_by_key)]


def get_readings_by_entity(inputs):
    by_entity = defaultdict(list)
    for widget in read_unique_widgets(inputs):
        if widget["entity_id"] and widget["likes_text"] is not None:
            by_entity[widget["entity_id"]].append(widget)
    return by_entity


def page_records(inputs):
    """Return a parsed record for each page with non-null HTML, sorted by fetch time and page ID."""
    likes = {
        entity: history[-1]["likes_text"]
        for entity, history in get_readings_by_entity(inputs).items()
    }
    pages = sorted(
        read_input_rows(inputs, "title_pages"),
        key=lambda page: (page["fetched_at"], page["page_id"]),
    )
    return [
        {
            "page_id": page["page_id"],
            "fetched_at": page["fetched_at"],
            **parse_page_record(page["url"], page["html"], likes),
        }
        for page in pages
        if page["html"] is not None
    ]


def to_flat_file_rows(rows):
    """Cast non-null values to strings, as in a flat file, and assign `line_no` in input order."""
    string_rows = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    return [row | {"line_no": line_no} for line_no, row in enumerate(string_rows)]


def load_lines_with_sql(statement, inputs, lines, passthrough_column):
    """Run the SQL with `lines` as `movie_metadata`, then add `passthrough_column` from each title's last line."""
    rows = run_sql(statement, inputs, movie_metadata=to_flat_file_rows(lines))
    last_value_by_title = {
        (line["movie_title"] or "").strip(): line.get(passthrough_column)
        for line in lines
    }
    return [
        row | {passthrough_column: last_value_by_title[row["movie_title"]]}
        for row in rows
    ]


def parse_csv_records(content):
    """Parse CSV text one character at a time and return a (fields, quotes_closed) tuple per record."""
    records, fields, state = [], [""], "start"
    for char in re.findall(r"\r\n|.", content.removeprefix("\ufeff"), re.S) + [None]:
        if state == "quoted" and char is not None:
            state = "after quote" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char in ("\n", "\r\n", None):
            if (fields, state) != ([""], "start"):
                records.append((fields, state != "quoted"))
            fields, state = [""], "start"
        elif char == ",":
            fields, state = fields + [""], "start"
        elif char == '"' and state != "bare":
            fields[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        else:
            fields[-1] += char
            state = "bare"
    return records


def parse_delivery_records(files, columns):
    """Parse all delivery files into records ordered by export time, file ID and record number."""
    rows = []
    for file in sorted(files, key=lambda file: (file["exported_at"], file["file_id"])):
        records = parse_csv_records(file["content"])
        for record_no, (fields, quotes_closed) in enumerate(records[1:], start=1):
            header = [name.lower() for name in records[0][0]]
            well_formed = quotes_closed and len(fields) == len(header)
            values = {
                name: (
                    fields[header.index(name)] or None
                    if well_formed and name in header
                    else None
                )
                for name in columns
            }
            rows.append(
                {
                    "file_id": file["file_id"],
                    "record_no": record_no,
                    "well_formed": well_formed,
                    **values,
                }
            )
    return rows


def parse_feed_line(line):
    """Parse and type-check one JSON feed line, returning (status, record)."""
    try:
        record = json.loads(line.strip(" \t\r\n").removesuffix(","))
    except ValueError:
        return "broken", {}
    if not isinstance(record, dict):
        return "broken", {}
    list_fields = "genres country language plot_keywords color budget gross imdb_score duration content_rating cast_info"
    field_types = dict.fromkeys(list_fields.split(), list) | {"director_info": dict}
    field_types |= dict.fromkeys(
        ["num_voted_users", "num_user_for_reviews", "num_critic_for_reviews"], int
    )
    types_match = all(
        record.get(name) is None or type(record[name]) is expected
        for name, expected in field_types.items()
    )
    return ("ok", record) if types_match else ("mistyped", {})
