"""Brute-force reference implementations of the jobs SQL cannot express. They share no code with the library."""

import csv
import io
import re
from collections import Counter, defaultdict
from datetime import datetime
from functools import cache
from html.parser import HTMLParser

import numpy as np
import regex

from tests.support import read_rows


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = dict(reversed(attrs))
        self.parent = parent
        self.children = []
        self.css = self.attrs.get("class") or ""

    def all(self, tag, predicate=lambda node: True):
        for child in self.children:
            if isinstance(child, Node):
                if child.tag == tag and predicate(child):
                    yield child
                yield from child.all(tag, predicate)

    @property
    def text(self):
        return "".join(
            child.text if isinstance(child, Node) else child for child in self.children
        )


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", [], None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.current)
        self.current.children.append(node)
        if tag not in ("br", "meta", "img", "hr"):
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node and node.tag != tag:
            node = node.parent
        self.current = node.parent if node else self.current

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(data)


def parse_html(html):
    parser = _TreeParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def first_text(nodes):
    return next((node.text for node in nodes), None)


def _class_predicate(name):
    return lambda node: name in node.css.split()


def _itemprop_predicate(name):
    return lambda node: node.attrs.get("itemprop") == name


def _place(byline):
    for line in (byline or "").split("\n"):
        open_paren = line.rfind("(", 0, max(line.rfind(")"), 0))
        if open_paren >= 0:
            return line[open_paren : line.rfind(")")].strip("()")
    return None


def _extract_attributes(table):
    attributes = {}
    for row in table.all("tr") if table else ():
        key = first_text(row.all("td", lambda cell: "review-rating-header" in cell.css))
        value = first_text(row.all("td", _class_predicate("review-value")))
        stars = next(
            row.all("td", lambda cell: "review-rating-stars" in cell.css), None
        )
        if value is None and stars:
            value = max(
                (
                    star.text
                    for star in stars.all("span", lambda s: s.css == "star fill")
                ),
                default=None,
            )
        if key is not None:
            attributes[key] = value
    return attributes


def _extract_review_fields(article):
    def find_in_body(tag, predicate=lambda node: True):
        return (
            node
            for body in article.all("div", _class_predicate("body"))
            for node in body.all(tag, predicate)
        )

    header = first_text(find_in_body("h2"))
    content = first_text(article.all("div", _class_predicate("text_content")))
    raw_id = re.search(r"position-content review-([0-9]*)", article.css)[1]
    return {
        "review_id": int(raw_id) if raw_id and int(raw_id) < 2**63 else None,
        "rating": first_text(
            span
            for div in article.all("div", _class_predicate("rating-10"))
            for span in div.all("span")
        ),
        "header": header and header.strip('"'),
        "author": first_text(
            span
            for node in find_in_body("span", _itemprop_predicate("author"))
            for span in node.all("span")
        ),
        "published": next(
            (
                time.attrs.get("datetime")
                for time in find_in_body("time", _itemprop_predicate("datePublished"))
            ),
            None,
        ),
        "place": _place(first_text(find_in_body("h3"))),
        "content": content and content.strip(),
        "attrs": _extract_attributes(
            next(find_in_body("table", _class_predicate("review-ratings")), None)
        ),
    }


@cache
def extracted_reviews(data_dir):
    def is_review(node):
        return (
            "comp comp_media-review-rated list-item media position-content review-"
            in node.css
        )

    return [
        page | {"record_pos": position} | _extract_review_fields(article)
        for page in {
            page["page_id"]: page for page in read_rows(data_dir, "review_pages")
        }.values()
        for position, article in enumerate(
            parse_html(page["html"]).all("article", is_review), 1
        )
    ]


def is_complete(review):
    return all(
        review[name] is not None
        for name in ("rating", "header", "author", "published", "place", "content")
    )


def _parse_date_strict(text, date_format):
    parsed = datetime.strptime(text, date_format)
    if parsed.strftime(date_format) != text:
        raise ValueError(text)
    return parsed.date()


def cleaned(review):
    """Cast the fields of a complete review to their types. Return None if any cast fails."""
    attrs = review["attrs"]
    rating_labels = [
        "Seat Comfort",
        "Cabin Staff Service",
        "Food & Beverages",
        "Ground Service",
        "Value For Money",
        "Inflight Entertainment",
    ]
    ratings = [
        review["rating"],
        *(attrs[label] for label in rating_labels if attrs.get(label) is not None),
    ]
    if not all(re.fullmatch(" *[0-9]{1,9} *", rating) for rating in ratings):
        return None
    try:
        published = _parse_date_strict(review["published"], "%Y-%m-%d")
        if attrs.get("Date Flown") is not None:
            _parse_date_strict(attrs["Date Flown"], "%B %Y")
    except ValueError:
        return None
    prefix, separator, rest = review["content"].partition("|")
    content = rest if separator and "Verified" in prefix else prefix + rest
    return review | {
        "rating": int(ratings[0]),
        "published": published,
        "content": content,
        "recommended": attrs.get("Recommended"),
    }


def extract_clean_reviews(data_dir):
    return list(
        filter(None, map(cleaned, filter(is_complete, extracted_reviews(data_dir))))
    )


def read_exported_records(data_dir):
    """Parse the exported CSV files and return the valid records and the file id of each malformed record."""
    valid, malformed = [], []
    for file in read_rows(data_dir, "review_files"):
        for record in list(
            filter(None, csv.reader(io.StringIO(file["body"], newline="")))
        )[1:]:
            values = [
                (
                    None
                    if v
                    in ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null")
                    else v
                )
                for v in record
            ]
            if len(values) == 6 and all(
                v is None or re.fullmatch("[0-9]{1,9}", v) for v in values[:2]
            ):
                valid.append(
                    (file["file_id"], *(v and int(v) for v in values[:2]), *values[2:])
                )
            else:
                malformed.append((file["file_id"],))
    return valid, malformed


class RecurrentScorer:
    """Reference LSTM forward pass that processes one review and one token at a time."""

    def __init__(self, data_dir):
        self.lemmas, self.vectors = {}, {}
        for entry in read_rows(data_dir, "lexicon"):
            if entry["in_dictionary"] and not entry["is_stopword"]:
                pos = {"J": "a", "V": "v", "R": "r"}.get((entry["tag"] or "")[:1], "n")
                matching_lemmas = (
                    e["lemma"]
                    for e in entry["lemmas"] or ()
                    if e and e["pos"] == pos and e["lemma"] is not None
                )
                self.lemmas[entry["word"]] = next(matching_lemmas, entry["word"])
        for row in sorted(
            read_rows(data_dir, "vector_lines"), key=lambda row: row["line_no"]
        ):
            word, *values = row["line"].split() or [""]
            try:
                vector = np.array(
                    [0.0 if value == "." else float(value) for value in values]
                )
            except ValueError:
                continue
            if len(vector) == 300 and (np.abs(vector) < 3.4e38).all():
                self.vectors[word] = vector.astype(np.float32)
        self.tensors = {
            t["tensor"]: np.reshape(t["weights"], t["shape"])
            for t in read_rows(data_dir, "model_weights")
        }

    def _inputs(self, text, fallback=""):
        words = regex.findall(
            r"[\pL\p{Nd}]+(?:['-][\pL\p{Nd}]+)*",
            re.sub("<.*?>", "", text or "").lower(),
        )
        normalized = (
            " ".join(self.lemmas[word] for word in words if word in self.lemmas)
            or fallback
        )
        return [
            self.vectors.get(token, np.zeros(300))
            for token in normalized.lower().replace("'", " ' ").split()
        ]

    def _outputs(self, layer, inputs):
        """Return the initial zero state followed by the hidden state at each time step."""
        w, u, b1, b2 = (
            self.tensors[f"{layer}.{param}_l0"]
            for param in ("weight_ih", "weight_hh", "bias_ih", "bias_hh")
        )
        outputs, c = [np.zeros(u.shape[1])], 0
        for x in inputs:
            i, f, g, o = np.split(w @ x + b1 + u @ outputs[-1] + b2, 4)
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            outputs.append(np.tanh(c) / (1 + np.exp(-o)))
        return outputs

    def _head(self, model, state):
        dense = np.maximum(
            self.tensors[f"{model}/fc1.weight"] @ state
            + self.tensors[f"{model}/fc1.bias"],
            0,
        )
        return (
            self.tensors[f"{model}/fc2.weight"] @ dense
            + self.tensors[f"{model}/fc2.bias"]
        ).item()

    def _body(self, model, inputs):
        return self._outputs(
            f"{model}/lstm2", self._outputs(f"{model}/lstm1", inputs)[1:]
        )[-1]

    def one_field(self, review):
        return self._head(
            "one_field", self._body("one_field", self._inputs(review["content"]))
        )

    def two_field(self, review):
        body = self._body("two_field", self._inputs(review["content"], "flight"))
        header = self._outputs(
            "two_field/lstm3", self._inputs(review["header"], "flight")
        )[-1]
        return self._head("two_field", np.concatenate([body, header]))


get_recurrent_scorer = cache(RecurrentScorer)


def kmeans(points, centroids, distance=lambda dx, dy: dx * dx + dy * dy):
    """Run k-means and return each iteration's per-cluster (n, cost, x, y) and the final cluster assignments."""
    history = []
    while True:
        nearest = [
            min((distance(x - cx, y - cy), n) for n, (cx, cy) in enumerate(centroids))
            for x, y in points
        ]
        members = defaultdict(list)
        for point, (cost, cluster) in zip(points, nearest):
            members[cluster].append((cost, *point))
        updated = [
            tuple(np.mean(members[n], axis=0)[1:].tolist()) if members[n] else old
            for n, old in enumerate(centroids)
        ]
        history.append(
            [
                (
                    len(members[n]),
                    float(sum(m[0] for m in members[n])),
                    *map(float, new),
                )
                for n, new in enumerate(updated)
            ]
        )
        if (
            len(history) == 100
            or max(distance(x - a, y - b) for (x, y), (a, b) in zip(updated, centroids))
            <= 1e-9
        ):
            return history, [cluster for _, cluster in nearest]
        centroids = updated


def first_principal_component(vectors):
    """Return the explained variance and axis of the first principal component via SVD. Needs at least two vectors."""
    _, singular_values, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    axis = components[0] * np.sign(
        next(value for value in components[0] if abs(value) > 1e-9)
    )
    return float(singular_values[0] ** 2 / (len(vectors) - 1)), axis.tolist()


def top_candidates(user_edges, candidate_edges, excluded, k):
    """Join (via, user) and (via, candidate) edges and return each user's top k (user, rank, candidate, paths)."""
    path_counts = defaultdict(Counter)
    for via, user in user_edges:
        path_counts[user].update(
            c
            for v, c in candidate_edges
            if v == via and c != user and (user, c) not in excluded
        )
    return [
        (user, rank, *entry)
        for user, counts in path_counts.items()
        for rank, entry in enumerate(
            sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:k], 1
        )
    ]


def area_under_roc(scores):
    """Compute ROC AUC from (label, logit) pairs."""
    positives, negatives = (
        np.array([logit for label, logit in scores if label == target])
        for target in (1, 0)
    )
    return float(
        np.mean(
            [
                np.mean((logit > negatives) + 0.5 * (logit == negatives))
                for logit in positives
            ]
        )
    )
