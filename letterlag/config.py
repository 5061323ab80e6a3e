"""Thresholds, site rules and the semantics switch shared by all operators.

Two readings of the reporting rules exist.  ``"legacy"`` reproduces the
established report exactly, including its quirks, so figures stay comparable
with earlier reports.  ``"corrected"`` applies the stated intent:

* period ends and the validation window include their whole last day;
* letters matched to a stay carry that stay's number instead of 0;
* closeness of a send to discharge is measured in whole calendar days;
* when only one system has a send date, that date is used.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

LEGACY = "legacy"
CORRECTED = "corrected"


@dataclass(frozen=True)
class SpecialtyRule:
    """Maps a letter form label (and optionally a folder label) to a specialty."""

    form_labels: tuple[str, ...]
    specialty: str
    folder_label: str | None = None


@dataclass(frozen=True)
class SiteRules:
    """Hospital-specific labels.  Text comparisons on these ignore case and
    trailing spaces, as the health-record database does."""

    # Ordered form-label rules; the first match wins, otherwise the specialty
    # is the label of the letter folder's centre.
    specialty_rules: tuple[SpecialtyRule, ...] = ()
    # (discharging centre long label, folder label) pairs accepted as a service
    # match even when the centres differ.
    affinity_exceptions: tuple[tuple[str, str], ...] = ()
    # Units whose transfer letters (type 00082) count as discharge letters.
    transfer_units: tuple[str, ...] = ()


# Site rules of the sample hospital described by the bundled test tables.
SAMPLE_SITE = SiteRules(
    specialty_rules=(
        SpecialtyRule(("Discharge letter - Intensive care unit",), "INTENSIVE CARE"),
        SpecialtyRule(
            ("Discharge letter - Stroke unit", "Discharge letter - Stroke unit B"),
            "NEUROLOGY",
        ),
        SpecialtyRule(("Discharge letter - Diabetology",), "INTERNAL MEDICINE"),
        SpecialtyRule(
            ("Discharge letter - Recovery room",),
            "THORACIC SURGERY",
            folder_label="Thoracic surgery",
        ),
        SpecialtyRule(("Emergency letter",), "EMERGENCY"),
    ),
    affinity_exceptions=(
        ("NEUROSURGERY", "Spine clinic"),
        ("ANAESTHESIA", "Obstetrics"),
    ),
    transfer_units=("601R", "602R"),
)


@dataclass(frozen=True)
class Rules:
    """Everything an operator may need besides its input DataFrames."""

    site: SiteRules = field(default_factory=lambda: SAMPLE_SITE)
    semantics: str = LEGACY
    validated_status: int = 3
    # Stay types eligible for linked letters, and for letters matched by patient.
    stay_types: tuple[int, ...] = (1, 8)
    matched_stay_types: tuple[int, ...] = (1,)
    # Validation window around the stay, in days.
    window_days_before: int = 1
    window_days_after: int = 5
    min_nights: int = 1
    # Form labels containing one of these (any case) are excluded.
    excluded_form_words: tuple[str, ...] = ("hdj", "extraction")
    letter_type: str = "00209"
    transfer_type: str = "00082"
    # Delivery gateway vocabulary.
    letter_document_type: str = "Lettre de liaison"
    patient_role: str = "Patient"
    success_status: str = "Réussite"
    failed_status: str = "Échec"
    # Delays below this many days are treated as data errors.
    min_delay_days: int = -3
    late_threshold_days: int = 30
    target_pct: float = 50.0
    weak_pct: float = 25.0

    @property
    def corrected(self) -> bool:
        return self.semantics == CORRECTED

    def with_semantics(self, semantics: str) -> "Rules":
        if semantics not in (LEGACY, CORRECTED):
            raise ValueError(f"unknown semantics {semantics!r}")
        return replace(self, semantics=semantics)


DEFAULT_RULES = Rules()
CORRECTED_RULES = Rules(semantics=CORRECTED)
