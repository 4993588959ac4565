"""Raw CSV test data: two seasons, combine results and draft picks.

All data is synthetic.
"""

from pathlib import Path

from draftroom.sources.schemas import COMBINE_RESULTS
from tests.support import write_csv

_UNUSED_COLUMNS = (
    "Uniform Number,Height,Weight,Home Town,Home State,Home Country,Last School"
)

# The seasons differ in column order and in which statistics they include.
_LINES_BY_FILE = {
    "2005/player.csv": [
        f"Player Code,Team Code,First Name,Last Name,Class,Position,{_UNUSED_COLUMNS}",
        "2,,,,,,,,,,,,",
        "1,5,A.J.,Moss,JR,TB,,,,,,,",
    ],
    "2006/player.csv": [
        f"{_UNUSED_COLUMNS},Position,Class,Last Name,First Name,Team Code,Player Code",
        ",,,,,,,TB,SR,Moss,A.J.,5,1",
    ],
    "2005/player-game-statistics.csv": [
        "Player Code,Game Code,Rush Att,Rush Yard",
        "1,1,10,30",
    ],
    "2006/player-game-statistics.csv": [
        "Rush Yard,Tackle-For-Loss,Game Code,Player Code",
        "20,0.5,2,1",
    ],
    "team.csv": ["Team Code,Name,Conference Code", "5,North,9"],
    "conference.csv": ["Conference Code,Name", "9,Coast"],
    "picks.csv": [
        "Year,Name,Position,College,Round,Pick",
        "cut,off",
        "2007,AJ Moss,RB,North,3,70",
    ],
}

_RESULTS = [
    dict(year=2001),
    dict(
        year=2007, firstname="AJ", lastname="MOSS", position="RB", round=3, weight=210
    ),
]


def write_raw_files(output_dir: Path) -> Path:
    """Write the raw CSV files to `output_dir` and return that directory."""
    header = [*list(COMBINE_RESULTS)[1:-2], "", ""]
    write_csv(
        output_dir / "combine.csv",
        header,
        [map(result.get, header) for result in _RESULTS],
    )
    for name, lines in _LINES_BY_FILE.items():
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_text("\n".join(lines) + "\n")
    return output_dir
