"""The persona catalogue. Ids are fixed; names and marketing actions can be overridden."""

from collections.abc import Mapping
from typing import NamedTuple

SPENDER, COLLECTOR, SPECIALIST, CASUAL = PERSONA_IDS = (0, 1, 2, 3)

# Sentinel persona id for reports that also count rejected requests or unknown users.
NO_PERSONA = -1


class Persona(NamedTuple):
    name: str
    marketing_action: str


Catalogue = Mapping[int, Persona]

# Default persona names and marketing actions, used when no personas table is provided.
DEFAULT_CATALOGUE: Catalogue = {
    SPENDER: Persona(
        "The Whale",
        "Target with high-ticket battle passes and expansion packs.",
    ),
    COLLECTOR: Persona(
        "The Digital Hoarder",
        "Trigger notifications during major platform seasonal sales.",
    ),
    SPECIALIST: Persona(
        "The Hyper-Focused Specialist",
        "Serve customized microtransactions or DLC for their anchored game.",
    ),
    CASUAL: Persona(
        "The Casual Explorer",
        "Target with free-to-play conversions or high-discount introductory bundles.",
    ),
}
