"""Single-machine reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import csv
import html
import io
import json
import math
import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

CAR_FIELDS = ("car_model", "year_of_manufacture", "price", "fuel")


def parse_car_records(files) -> list[tuple]:
    """Parse ``(file_name, payload)`` pairs into numbered, typed records."""
    parsers = {
        "csv": _parse_csv_records,
        "json": _parse_json_records,
        "xml": _parse_xml_records,
    }
    rows = []
    for file_name, payload in files:
        parse = parsers.get(file_name.rpartition(".")[2], lambda _: [])
        for record_no, record in enumerate(parse(payload), start=1):
            model, year, price, fuel = (record.get(field) for field in CAR_FIELDS)
            values = (
                model or None,
                _parse_number(int, year),
                _parse_number(float, price),
                fuel or None,
            )
            rows.append((file_name, record_no, *values))
    return rows


def deduplicate_car_models(files) -> list[tuple]:
    """Return the first record per model, with its rounded price, file name and record number."""
    sorted_records = sorted(
        parse_car_records(files), key=lambda row: (row[0].rpartition(".")[2], *row[:2])
    )
    first_by_model = {}
    for file_name, record_no, model, year, price, fuel in sorted_records:
        rounded_price = None if price is None else float(np.round(price, 2))
        first_by_model.setdefault(
            model, (model, year, rounded_price, fuel, file_name, record_no)
        )
    return list(first_by_model.values())


def extract_smoking_table(page: str | None) -> list[list[str]]:
    """Extract the smoking table's rows from an HTML page, assuming no nested tables."""
    for table in re.findall(
        r"(?is)<table.*?</table>", _strip_comments_and_scripts(page, "")
    ):
        if re.search(r"(?i:<caption>)[^<]*daily smokers by age", table):
            bodies = "".join(
                re.findall(r"(?is)<tbody>(.*?)(?=</?t(?:body|foot|able))", table)
            )
            rows = re.split(r"(?i)<tr[^>]*>", bodies)[1:]
            return [
                list(map(_extract_cell_text, re.split(r"(?i)<t[dh][^>]*>", row)[1:]))
                for row in rows
            ]
    return []


def extract_smoking_facts(page: str | None) -> list[tuple[str, int, str]]:
    """Extract smoking facts from an HTML page, assuming flat lists and sections in card divs."""
    page = _strip_comments_and_scripts(page, "<i></i>")
    leading_texts = [texts[0] for texts in _extract_item_texts(page) if texts]
    facts = []
    for phrase in ("adult men", "adult women"):
        facts += [
            (phrase, 0, leading_text.strip())
            for leading_text in leading_texts
            if phrase in leading_text
        ][:1]
    sections = re.findall(
        r'(?s)(?i:<h4>)[^<]*By Age(.*?)(?=<div class="card">|</main>)', page
    )
    bodies = re.findall(r'(?s)<div class="body">.*?</div>', "".join(sections))
    texts = [
        text for body in bodies for item in _extract_item_texts(body) for text in item
    ]
    return facts + [("By Age", index, text.strip()) for index, text in enumerate(texts)]


def predict_softmax_probabilities(
    train_features, labels, test_features, penalty: float
) -> np.ndarray:
    """Fit multinomial logistic regression by Newton's method and predict class probabilities."""
    design = np.column_stack([np.ones(len(train_features)), train_features])
    one_hot_labels = np.asarray(labels)[:, None] == np.unique(labels)
    num_coefs = design.shape[1]
    num_classes = one_hot_labels.shape[1]
    ridge = np.tile([0.0] + [penalty] * (num_coefs - 1), num_classes)
    weights = np.zeros(num_classes * num_coefs)

    def predict_proba(features):
        logits = features @ weights.reshape(num_classes, num_coefs).T
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(30):
        p = predict_proba(design)
        gradient = ((p - one_hot_labels).T @ design).ravel() + ridge * weights
        hessian_blocks = [
            [
                design.T * (p[:, a] * ((a == b) - p[:, b])) @ design
                for b in range(num_classes)
            ]
            for a in range(num_classes)
        ]
        weights -= np.linalg.lstsq(np.block(hessian_blocks) + np.diag(ridge), gradient)[
            0
        ]
    return predict_proba(np.column_stack([np.ones(len(test_features)), test_features]))


def fit_least_squares(features, labels) -> np.ndarray:
    """Fit ordinary least squares and return the intercept followed by the coefficients."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(features)), features]), labels)[
        0
    ]


def compute_roc_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def _parse_number(numeric_type, value):
    try:
        number = numeric_type(str(value))
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def _parse_csv_records(payload):
    return list(csv.DictReader(io.StringIO(payload, newline="")))


def _parse_json_records(payload):
    for line in payload.split("\n"):
        try:
            record = json.loads(line)
        except ValueError:
            continue
        if isinstance(record, dict):
            yield record


def _parse_xml_records(payload):
    def get_child_elements(node):
        return [
            child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE
        ]

    try:
        rows = get_child_elements(minidom.parseString(payload).documentElement)
    except ExpatError:
        return []
    return [
        {
            field.tagName: "".join(text.data for text in field.childNodes)
            for field in get_child_elements(row)
        }
        for row in rows
    ]


def _strip_comments_and_scripts(page, replacement):
    return re.sub(r"(?is)<!--.*?-->|<script.*?</script>", replacement, page or "")


def _extract_cell_text(markup):
    inner_html = re.split(r"(?i)</t[dhr]>", markup)[0]
    text = re.sub(
        r"[ \t\r\n]+", " ", html.unescape(re.sub(r"<[^>]*>", "", inner_html))
    ).strip(" ")
    return re.sub(r"<.*?>", " ", text).replace("\N{NO-BREAK SPACE}", "")


def _extract_item_texts(markup):
    items = re.findall(r"(?is)<li[^>]*>(.*?)(?=</?li|</ul)", markup)
    item_texts = [re.split(r"(?s)<\w+[^>]*>.*?</\w+>", item) for item in items]
    return [[html.unescape(text) for text in texts if text] for texts in item_texts]
