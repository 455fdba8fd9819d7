"""Generate small, dense input tables in which nearly every row has a data quality issue.

All IDs, names and requests are synthetic, and the malformed values are intentional.
"""

import random
from datetime import UTC, datetime, timedelta

from theragraph import vocabulary

_NODES_PER_KIND = {
    "Gene": 22,
    "Compound": 14,
    "Disease": 12,
    "Anatomy": 4,
    "Pathway": 3,
    "Side Effect": 3,
    "Symptom": 3,
}
_EDGES_PER_CODE = {
    "CtD": 12,
    "CpD": 6,
    "DsD": 16,
    "Gr>G": 45,
    "GiG": 30,
    "DlA": 18,
    "AuG": 12,
    "AdG": 12,
    "CbG": 90,
}
_NAMES = (
    *(
        None,
        "",
        " ",
        "alpha fever",
        "Alpha Fever",
        " alpha fever ",
        "alpha fevr",
        "alpha fewer",
        "lpha fever",
    ),
    *(
        'say "when"',
        '"open',
        "tab\there",
        "back\\slash",
        "a, b",
        "line\nfeed",
        "carriage\rreturn",
        "long" * 60,
    ),
    *(
        "caf\N{LATIN SMALL LETTER E WITH ACUTE} pox",
        "cafe\N{COMBINING ACUTE ACCENT} pox",
        "cafe pox",
    ),
    *("\N{DNA DOUBLE HELIX} strand", "\N{FULLWIDTH LATIN SMALL LETTER Z} strand"),
)
_SEARCH_TERMS = (*_NAMES, "alpa fevr", "x strand")
_MALFORMED_CODES = (
    None,
    "",
    " ",
    "ctd",
    "DlA ",
    "Gx/G",
    "C=C",
    "007",
    "_hidden",
    "x" * 300,
    "\N{PILL}",
    "a%2Fb",
    "[*]",
)
_NODE_HEADERS = (
    "id\tname\tkind",
    "kind\tid\tname",
    "id\tkind",
    "name\tkind",
    'name\t"id"\tkind\tname',
    "",
)
_EDGE_HEADERS = (
    "source\tmetaedge\ttarget",
    "target\tmetaedge\tsource\tnote",
    "source\tmetaedge",
)
_START_TIME = datetime(2025, 9, 29, 22, tzinfo=UTC)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _TableGenerator(random.Random(seed))
    return {
        "raw_nodes": generator.ordered(generator.nodes()),
        "raw_edges": generator.ordered(generator.edges()),
        "node_updates": generator.ordered(
            generator.in_loads(generator.nodes(), [1, 2, 5, 9])
        ),
        "edge_updates": generator.ordered(
            [
                (*row, generator.moment())
                for row in generator.in_loads(generator.edges(), [1, 3, 5])
            ]
        ),
        "node_lines": generator.ordered(
            generator.lines(generator.nodes(), vocabulary.NODE_FIELDS, _NODE_HEADERS)
        ),
        "edge_lines": generator.ordered(
            generator.lines(generator.edges(), vocabulary.TRIPLE, _EDGE_HEADERS)
        ),
        "edge_types": [
            (code, rel.source_kind, "relates to", rel.target_kind)
            for code, rel in generator.codes.items()
        ],
        "lookup_requests": generator.requests(),
        "pair_reviews": generator.reviews(),
    }


class _TableGenerator:
    def __init__(self, chance: random.Random):
        self.chance = chance
        relations = [
            value
            for value in vars(vocabulary).values()
            if isinstance(value, vocabulary.Relation)
        ]
        self.codes = {
            code: relation for relation in relations for code in relation.codes
        }

    def rarely(self, default, *edge_cases):
        return (
            self.chance.choice(edge_cases) if self.chance.random() < 0.08 else default
        )

    def id(self, kind: str) -> str | None:
        kind = self.rarely(kind, *_NODES_PER_KIND)
        node_id = f"{kind}::{self.chance.randrange(_NODES_PER_KIND[kind])}"
        return self.rarely(
            node_id,
            None,
            "",
            "bare",
            f" {node_id}",
            node_id.lower(),
            f"{kind}::\N{PILL}" + "x" * 25,
        )

    def moment(self) -> datetime | None:
        offset = timedelta(
            minutes=30 * self.chance.randrange(120),
            microseconds=self.chance.choice([0, 0, 1]),
        )
        return self.rarely(
            _START_TIME + offset,
            None,
            datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
        )

    def nodes(self) -> list[tuple]:
        kinds = [
            kind for kind, count in _NODES_PER_KIND.items() for _ in range(3 * count)
        ]
        self.chance.shuffle(kinds)
        return [
            (
                self.id(kind),
                self.chance.choice(_NAMES),
                self.rarely(kind, None, "", kind + " "),
            )
            for kind in kinds
        ]

    def edges(self) -> list[tuple]:
        rows = [
            (
                self.id(relation.source_kind),
                self.rarely(code, *_MALFORMED_CODES),
                self.id(relation.target_kind),
            )
            for code, relation in self.codes.items()
            for _ in range(_EDGES_PER_CODE.get(code, 45))
        ]
        clone_ids = {"Compound::0": "Compound::1", "Disease::0": "Disease::1"}
        rows = [row for row in rows if row[0] not in clone_ids.values()]
        rows += [
            (clone_ids[source], code, target)
            for source, code, target in rows
            if source in clone_ids
        ]
        rows += self.chance.sample(rows, 60)
        self.chance.shuffle(rows)
        return rows

    def in_loads(self, rows: list[tuple], load_ids: list[int]) -> list[tuple]:
        return [
            (self.chance.choice(load_ids), *row)
            for row in self.chance.choices(rows, k=len(rows) // 2)
        ]

    def lines(
        self, rows: list[tuple], fields: tuple[str, ...], headers: tuple[str, ...]
    ) -> list[tuple]:
        file_headers = dict(
            zip(
                ("a.tsv", "a", "b c+d%20.tsv", "007", "_x/y=z", "\N{PILL}.tsv"), headers
            )
        )
        lines = list(file_headers.items())
        for row in rows:
            name = self.chance.choice(["a.tsv", *file_headers])
            values = (
                self.field(dict(zip(fields, row)).get(column.strip('"')))
                for column in file_headers[name].split("\t")
            )
            line = "\t".join(values)
            lines.append(
                (
                    name,
                    self.rarely(
                        line,
                        "",
                        file_headers[name],
                        line + "\t",
                        line.rpartition("\t")[0],
                    ),
                )
            )
        return [(name, self.rarely(line, line + "\r")) for name, line in lines]

    def field(self, value: str | None) -> str:
        text = (value or "").replace("\n", "").replace("\r", "")
        quoted = '"' + text.replace('"', '""') + '"'
        return self.rarely(text, quoted, quoted + 'tail"')

    def requests(self) -> list[tuple]:
        rows = []
        for request_id in range(250):
            command = self.rarely(
                self.chance.choice(["profile", "name", "candidates"]),
                None,
                "Profile",
                "",
            )
            argument = (
                self.chance.choice(_SEARCH_TERMS)
                if command == "name"
                else self.id("Disease")
            )
            padded = argument and self.rarely(
                argument, f"\t{argument}\N{NO-BREAK SPACE}\n", f"\x1f{argument}"
            )
            caller = self.rarely(self.chance.randrange(3), None)
            rows.append(
                (request_id, caller, command, padded, self.moment(), _START_TIME)
            )
        return rows + self.chance.sample(rows, 30)

    def reviews(self) -> list[tuple]:
        labels = (self.chance.choice([0, 0, 1, None, 2]) for _ in range(120))
        return [
            (
                review_id,
                self.id("Compound"),
                self.id("Disease"),
                self.moment() or _START_TIME,
                label,
            )
            for review_id, label in enumerate(labels)
        ]

    def ordered(self, rows: list[tuple]) -> list[tuple]:
        """Prepend a non-contiguous `ord` value to each row, then shuffle the rows."""
        indexed_rows = [(7 * index - 100, *row) for index, row in enumerate(rows)]
        return self.chance.sample(indexed_rows, len(indexed_rows))
