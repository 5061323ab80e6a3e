"""Small made-up source tables for hand-worked cases.

Every value here is invented for the tests.  Each stay is discharged on
Monday 2024-03-04 at 14:00 from unit ``U1`` of the cardiology centre; its
letters use a mailed discharge-letter form and the cardiology folder.
"""

from __future__ import annotations

import datetime as dt
import os

from letterlag.sources.tables import SCHEMAS

DISCHARGE = dt.datetime(2024, 3, 4, 14, 0)


def day(text: str) -> dt.date:
    return dt.date(2024, int(text[:2]), int(text[3:]))


class CaseBuilder:
    """Collects rows for the source tables, then writes them as parquet."""

    def __init__(self):
        self.rows = {name: [] for name in SCHEMAS}
        self.rows["centres"] = [(1, "C1", "CARDIOLOGY", "CAR")]
        self.rows["units"] = [("U1", 1)]
        self.rows["forms"] = [(1, 1, "Discharge letter - Cardiology", "00209", 1)]
        self.rows["folders"] = [(1, "Cardiology", "S1", "C1")]
        self._letter = 0

    def stay(self, n: int, discharged_at: dt.datetime = DISCHARGE,
             entered_at: dt.datetime | None = None, admitted_at: dt.datetime | None = None,
             stay_type: int = 1, died_at: dt.datetime | None = None) -> None:
        entered_at = entered_at or discharged_at - dt.timedelta(days=3)
        admitted_at = admitted_at or entered_at
        self.rows["patients"].append((n, f"{n:010d}", died_at))
        self.rows["stays"].append((100 + n, 1000 + n, n, admitted_at, stay_type, 0))
        self.rows["segments"].append((100 + n, "1", 1, "U1", entered_at, discharged_at))

    def letter(self, n: int, validated: dt.datetime, ehr_sends: list, linked: bool = True) -> int:
        """A letter of stay ``n`` with one outbox recipient per EHR send day
        (``None`` for a recipient never sent)."""
        self._letter += 1
        letter_id = 500 + self._letter
        self.rows["letters"].append((letter_id, n, 100 + n if linked else None, 0, "C1", 1, 1,
                                     letter_id, validated - dt.timedelta(hours=2), None))
        self.rows["letter_history"].append((letter_id, 3, validated))
        for k, sent in enumerate(ehr_sends):
            sent_at = None if sent is None else dt.datetime.combine(sent, dt.time(16, 0))
            self.rows["outbox"].append((letter_id * 10 + k, letter_id, letter_id, sent_at, 4))
        return letter_id

    def gateway(self, n: int, sent_on: dt.date | None, role: str = "Patient",
                document_type: str = "Lettre de liaison", patient_no: str | None = None) -> None:
        k = len(self.rows["deliveries"])
        row = {f.name: None for f in SCHEMAS["deliveries"].fields}
        row.update(document_id=f"GW{k:012d}", document_type=document_type, stay_no=1000 + n,
                   patient_no=patient_no or str(n), channel="MSSANTE", recipient_role=role,
                   recipient_id=f"R{k}", sent_on=sent_on, status="Réussite", stay_type="HOSPI",
                   discharged_on=DISCHARGE.date())
        self.rows["deliveries"].append(tuple(row[f.name] for f in SCHEMAS["deliveries"].fields))

    def write(self, spark, folder: str) -> str:
        os.makedirs(folder, exist_ok=True)
        for name, schema in SCHEMAS.items():
            spark.createDataFrame(self.rows[name], schema).write.mode("overwrite").parquet(
                os.path.join(folder, f"{name}.parquet"))
        return folder
