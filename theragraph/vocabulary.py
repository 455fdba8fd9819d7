"""Node kinds and edge type codes used by the jobs. Input data may contain others."""

from dataclasses import dataclass

ANATOMY = "Anatomy"
COMPOUND = "Compound"
DISEASE = "Disease"
GENE = "Gene"
PATHWAY = "Pathway"
SIDE_EFFECT = "Side Effect"
SYMPTOM = "Symptom"

# Node kinds that have their own label in a stored graph; every other kind is stored as OTHER_LABEL.
LABELS = (DISEASE, COMPOUND, GENE, ANATOMY)
OTHER_LABEL = "Other"

# Node IDs have the format "<kind>::<external id>".
KIND_SEPARATOR = "::"

NODE_FIELDS = ("id", "name", "kind")
NODE_KEY = ("label", "id")
TRIPLE = ("source", "metaedge", "target")
PAIR = ("disease_id", "compound_id")


def id_prefix(kind: str) -> str:
    """Return the ID prefix for a node kind."""
    return kind + KIND_SEPARATOR


def id_column(kind: str) -> str:
    """Return the ID column name for a node kind, such as `side_effect_id`."""
    return kind.lower().replace(" ", "_") + "_id"


@dataclass(frozen=True)
class Relation:
    """Directed edges from `source_kind` nodes to `target_kind` nodes whose edge type is in `codes`."""

    source_kind: str
    codes: tuple[str, ...]
    target_kind: str

    @property
    def columns(self) -> tuple[str, str]:
        """Endpoint column names, derived from the node kinds, or `src` and `dst` if the kinds are equal."""
        if self.source_kind == self.target_kind:
            return "src", "dst"
        return id_column(self.source_kind), id_column(self.target_kind)


TREATMENTS = Relation(COMPOUND, ("CtD", "CpD"), DISEASE)
BINDINGS = Relation(COMPOUND, ("CbG",), GENE)
COMPOUND_GENES = Relation(COMPOUND, ("CbG", "CuG", "CdG"), GENE)
SIDE_EFFECTS = Relation(COMPOUND, ("CcSE",), SIDE_EFFECT)
ASSOCIATIONS = Relation(DISEASE, ("DaG",), GENE)
DISEASE_GENES = Relation(DISEASE, ("DuG", "DdG", "DaG"), GENE)
BODY_SITES = Relation(DISEASE, ("DlA",), ANATOMY)
SYMPTOMS = Relation(DISEASE, ("DhS",), SYMPTOM)
SUBTYPES = Relation(DISEASE, ("DsD",), DISEASE)
INTERACTIONS = Relation(GENE, ("GiG",), GENE)
GENE_REGULATION = Relation(GENE, ("Gr>G",), GENE)
MEMBERSHIPS = Relation(GENE, ("GmP",), PATHWAY)

# Signed relations list the up-regulating code first and the down-regulating code second.
ANATOMY_REGULATION = Relation(ANATOMY, ("AuG", "AdG"), GENE)
COMPOUND_REGULATION = Relation(COMPOUND, ("CuG", "CdG"), GENE)
DISEASE_REGULATION = Relation(DISEASE, ("DuG", "DdG"), GENE)
