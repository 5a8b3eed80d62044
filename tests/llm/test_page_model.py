"""The page model against enumeration of all states, and markup that training never shows."""

from itertools import product

import pytest

from ontime.llm.html_text import ContentModel, Counter, Page, observe

WORDS = "Words of the article that go on for a while. " * 6
MARKED = f"<body><nav><ul><li><a href=/>Home</a></ul></nav><article><h1>H</h1><p>{WORDS}<p>{WORDS}</article><footer>F</footer>"


@pytest.fixture(scope="module")
def model() -> ContentModel:
    counts = Counter()
    for _ in range(200):
        counts += observe(MARKED)
    return ContentModel(counts)


@pytest.mark.parametrize("html", ["<p>a", "<div><p>one<p>two three</div>four", f"<div><h1>T</h1><ul><li>x<li>{WORDS}</ul></div><p>y",
                                  "<table><tr><td><a href=/>l</a><td>m</table>"])
def test_probabilities_equal_enumeration(model, html):
    page = Page(html)
    n = len(page.tags)
    content, total = [0.0] * n, 0.0
    for states in product((0, 1), repeat=n):
        weight = 1.0
        for i, state in enumerate(states):
            for look in page.looks(i):
                weight *= model._look(look)[state]
            if i:
                weight *= model.bonds[page.nesting(i), states[page.parent[i]]][state]
        total += weight
        content = [c + weight * state for c, state in zip(content, states)]
    assert model.content(page) == pytest.approx([c / total for c in content], rel=1e-9)


@pytest.mark.parametrize("inner", ["<table><tr><td>Cell one<td>Cell two</table>", "<dl><dt>Term<dd>Meaning</dl>",
                                   "<x-note>Own tag</x-note>", "<pre>code  here</pre>"])
def test_markup_unknown_to_training_stays_in_an_article(model, inner):
    kept = model.text(f"<body><article><h1>H</h1><p>{WORDS}</p>{inner}<p>{WORDS}</p></article><footer>F</footer>")
    shown = " ".join(piece for i, piece in Page(inner).pieces)
    assert kept == " ".join(f"H {WORDS} {shown} {WORDS}".split())


def test_text_in_a_layout_table_is_found(model):
    cells = f"<td><a href=/a>Home</a></td><td><h1>H</h1><p>{WORDS}</p></td>"
    assert " ".join(f"H {WORDS}".split()) in model.text(f"<body><table><tr>{cells}</tr></table></body>")


def test_deeply_nested_page(model):
    assert model.text("<div>" * 50_000 + "</i>" * 50_000 + f"<p>{WORDS}") == WORDS.strip()
