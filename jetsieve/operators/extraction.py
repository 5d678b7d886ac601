"""Extract records from a column of HTML pages.

Fields are declared with ``Selector``, ``First`` and ``Each``. A single Arrow UDF parses each page once and
returns raw strings, leaving all trimming and type conversion to Spark. Spark's XML functions cannot be used
because real pages are not well formed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Any, Protocol
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from jetsieve.core.bounded import limit_arrow_batches

# Decoding fails on character references with thousands of digits. Eight digits already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_EMPTY_COMMENT = re.compile(r"<!---?>")
# A start tag that parses the same way regardless of what follows it, so it is safe to cache.
_PLAIN_START_TAG = re.compile(r'<[a-z][a-z0-9]*(?: [a-z-]+(?:="[^"]{0,200}")?)*>')
_MAX_KNOWN_TAGS = 10_000

# Elements that HTML defines as having no content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


@dataclass(frozen=True)
class Selector:
    """Selects elements by ``tag`` and, optionally, by searching the value of ``attribute`` for ``pattern``."""

    tag: str
    attribute: str | None = None
    pattern: re.Pattern | None = None

    def with_class(self, name: str) -> "Selector":
        return Selector(
            self.tag, "class", re.compile(rf"(?<!\S){re.escape(name)}(?!\S)")
        )

    def class_containing(self, text: str) -> "Selector":
        return Selector(self.tag, "class", re.compile(re.escape(text)))

    def where(self, attribute: str, equals: str) -> "Selector":
        return Selector(self.tag, attribute, re.compile(rf"\A{re.escape(equals)}\Z"))

    def matches(self, tag: str, attributes: Mapping[str, str]) -> bool:
        return tag == self.tag and (
            not self.pattern
            or bool(self.pattern.search(attributes.get(self.attribute, "")))
        )

    def find(self, scope: Element) -> Iterator[Element]:
        """Yield the matching descendants of ``scope`` in document order."""
        for element in scope.iter(self.tag):
            if element is not scope and (
                not self.pattern or self.pattern.search(element.get(self.attribute, ""))
            ):
                yield element


class PageParser(HTMLParser):
    """A reusable HTML parser that builds only the subtrees matching ``record_selector``, or the full tree if None.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. Pages from the same site repeat
    their tags, so simple start tags are parsed once and cached.
    """

    def __init__(self, record_selector: Selector | None = None):
        super().__init__()
        self._record = record_selector
        self._start_tags: dict[str, tuple[str, dict[str, str]]] = {}

    def parse(self, html: str) -> Element:
        """Parse a page and return a root element containing its outermost records."""
        self.reset()
        self._builder, self._open_names, self._n_open = (
            TreeBuilder(),
            ["#page"],
            defaultdict(int, {"#page": 1}),
        )
        root = self._builder.start("#page", {})
        # The number of open elements that are being built.
        self._n_building = int(self._record is None)
        self.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html))
        # Unparsed input that starts like markup was truncated at the end of the page, so it is not flushed.
        if self.rawdata == "<" or not self.rawdata.startswith("<"):
            self.close()
        self.handle_endtag("#page")
        return root

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        if self._n_building or self._record.matches(tag, attributes):
            self._builder.start(tag, attributes)
            self._n_building += 1
        self._open_names.append(tag)
        self._n_open[tag] += 1
        if tag in _VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._last_start = tag, {name: value or "" for name, value in reversed(attrs)}
        self._open(*self._last_start)

    def handle_endtag(self, tag: str) -> None:
        innermost = None
        while innermost != tag and self._n_open[tag]:
            innermost = self._open_names.pop()
            self._n_open[innermost] -= 1
            if self._n_building:
                self._builder.end(innermost)
                self._n_building -= 1

    def handle_data(self, data: str) -> None:
        if self._n_building and self._open_names[-1] not in ("script", "style"):
            self._builder.data(data)

    def parse_starttag(self, i: int) -> int:
        raw_tag = self.rawdata[i : self.rawdata.find(">", i) + 1]
        if cached := self._start_tags.get(raw_tag):
            self._open(*cached)
            return i + len(raw_tag)
        end = super().parse_starttag(i)
        if not self.cdata_elem and _PLAIN_START_TAG.fullmatch(raw_tag):
            if len(self._start_tags) >= _MAX_KNOWN_TAGS:
                self._start_tags.clear()
            self._start_tags[raw_tag] = self._last_start
        return end

    def parse_endtag(self, i: int) -> int:
        innermost = self._open_names[-1]
        if (
            self.cdata_elem
            or innermost == "#page"
            or not self.rawdata.startswith(f"</{innermost}>", i)
        ):
            return super().parse_endtag(i)
        self.handle_endtag(innermost)
        return i + len(innermost) + len("</>")

    def updatepos(self, i: int, j: int) -> int:
        """Skip the base class's line number tracking, which is not needed here."""
        return j

    def parse_comment(self, i: int, report: int = 1) -> int:
        """Treat ``<!-->`` as a complete comment, as HTML does. The base class would look for a later terminator."""
        empty_comment = _EMPTY_COMMENT.match(self.rawdata, i)
        return (
            empty_comment.end() if empty_comment else super().parse_comment(i, report)
        )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as a comment up to the next ``>``, as HTML does. The base class raises on unknown sections."""
        return self.parse_bogus_comment(i, report)


class Value(Protocol):
    """An extractor that reads a value from an element and declares its Spark data type."""

    data_type: DataType

    def read(self, element: Element) -> Any: ...


class Text:
    """Extracts the text of an element and its descendants, with entities decoded and whitespace unchanged."""

    data_type = StringType()

    def read(self, element: Element) -> str:
        return "".join(element.itertext())


@dataclass(frozen=True)
class Attribute:
    """Extracts an attribute value, or null if the attribute is missing."""

    name: str
    data_type = StringType()

    def read(self, element: Element) -> str | None:
        return element.get(self.name)


class Fields:
    """Extracts several values from one element as a struct."""

    def __init__(self, **values: Value):
        self.values = values
        self.data_type = StructType(
            [StructField(name, value.data_type) for name, value in values.items()]
        )

    def read(self, element: Element) -> dict[str, Any]:
        return {name: value.read(element) for name, value in self.values.items()}


class First:
    """Extracts a value from the first element matching a path of nested selectors, or null if there is no match."""

    def __init__(self, *path: Selector, value: Value | None = None):
        self.path, self.value = path, value or Text()
        self.data_type = self.value.data_type

    def _search(self, scope: Element, depth: int) -> Element | None:
        for element in self.path[depth].find(scope):
            match = (
                element
                if depth + 1 == len(self.path)
                else self._search(element, depth + 1)
            )
            if match is not None:
                return match
        return None

    def read(self, element: Element) -> Any:
        match = self._search(element, 0)
        return None if match is None else self.value.read(match)


class Each:
    """Extracts a value from every element matching a selector, as an array."""

    def __init__(self, selector: Selector, value: Value | None = None):
        self.selector = selector
        self.value = value or Text()
        self.data_type = ArrayType(self.value.data_type)

    def read(self, element: Element) -> list:
        return [self.value.read(match) for match in self.selector.find(element)]


def extract_records(
    pages: DataFrame, record_selector: Selector, fields: Mapping[str, Value]
) -> DataFrame:
    """Return one row per record in ``html``, with the page's other columns, a 1-based ``record_pos`` and ``fields``."""
    limit_arrow_batches(pages.sparkSession)
    extractor = Each(record_selector, Fields(**fields))
    arrow_type = to_arrow_type(extractor.data_type)

    @F.arrow_udf(extractor.data_type)
    def read_pages(batch: pa.Array) -> pa.Array:
        encoded = batch.dictionary_encode()
        parser = PageParser(record_selector)
        page_records = [
            extractor.read(parser.parse(html.as_py())) for html in encoded.dictionary
        ]
        return pa.array(page_records, arrow_type).take(encoded.indices)

    page_columns = [name for name in pages.columns if name != "html"]
    return (
        pages.where(F.col("html").isNotNull())
        .select(
            *page_columns,
            F.posexplode(read_pages("html")).alias("record_index", "record"),
        )
        .select(
            *page_columns, (F.col("record_index") + 1).alias("record_pos"), "record.*"
        )
    )
