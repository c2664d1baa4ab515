"""Naive reference implementation of record extraction: build the full tree with Python's parser, then search it."""

from __future__ import annotations

from collections.abc import Iterable
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from earshot.functions.text import WHITESPACE


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("")]

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta", "hr", "input", "link"):
            self.path.append(element)

    def handle_endtag(self, tag):
        matching_depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if matching_depths:
            del self.path[matching_depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "").text = data


def extract_tree_records(
    page: str | None, tag: str, css_class: str | None, field_classes: Iterable[str]
) -> list[tuple]:
    builder = _TreeBuilder()
    builder.feed(page or "")
    builder.close()

    def has_class(element: Element, name: str | None) -> bool:
        return name is None or name in element.get("class", "").split()

    def extract_field(container: Element, name: str) -> str | None:
        matches = (
            node
            for node in container.iter()
            if node is not container and has_class(node, name)
        )
        return next(
            ("".join(node.itertext()).strip(WHITESPACE) for node in matches), None
        )

    containers = [
        element
        for element in builder.path[0].iter(tag)
        if has_class(element, css_class)
    ]
    return [
        tuple(extract_field(container, name) for name in field_classes)
        for container in containers
    ]
