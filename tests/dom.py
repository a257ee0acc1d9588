"""A small DOM built with the standard library's HTML parser.

Used only by tests as an independent reading of the catalog markup, to check
the regular-expression extraction against a real parser.
"""

from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "hr", "input"}


class Node:
    def __init__(self, tag, attrs, parent=None):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def find_all(self, tag, cls=None):
        out = []
        for c in self.elements():
            if c.tag == tag and (cls is None or cls in c.classes()):
                out.append(c)
            out.extend(c.find_all(tag, cls))
        return out

    def find(self, tag, cls=None):
        hits = self.find_all(tag, cls)
        return hits[0] if hits else None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", [])
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self.skip += 1
            return
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        if tag == "script":
            self.skip -= 1
            return
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def parse(html):
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root
