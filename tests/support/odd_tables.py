"""Small random input tables covering the dirty data that the sources may contain.

All data, including the corrupted text, is synthetic. Values are sampled from small sets so that
ties, zeros and empty groups are common.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from areastat.census.areas import LEVEL_LABELS
from areastat.directory.facilities import STAFF_BANDS
from areastat.directory.listings import SUPPORT_CODES, TYPE_BY_CODE
from areastat.sources.tables import CENSUS_MEASURES, HOURS_COLUMNS, REASON_COLUMNS
from tests.support.tables import NEW_YEAR, write_tables

INVALID_NUMBERS = (
    None,
    "",
    " ",
    "*",
    "N/D",
    "n/d",
    "NA",
    "NaN",
    "Infinity",
    "-inf",
    "1d",
    "0x10",
    "19,4",
    "1 2",
    ".",
    "-",
)
NAMES = (
    "Ábaco",
    "Abedul",
    "abeto",
    "Ñandú",
    "Nogal, el",
    ' "Roble" \\ ',
    "dos\nlíneas",
    "Ábaco",
    " ",
)
EDITIONS = (
    *(f"{year}-{month}" for year in range(2018, 2024) for month in ("03", "10")),
    "2025-01",
    "2025-06",
    "2026-07",
)
# Centre coordinates of each state's tracts: in a city, across the date line, and near the north pole.
STATE_CENTRES = {"09": (19.4, -99.1), "02": (-16.8, 179.99), "31": (89.98, 0.0)}
MUNICIPALITIES = ("001", "002", "003", "014", "105")
TRACTS = tuple(f"{number:03}{'A' if number % 4 == 0 else 7}" for number in range(16))


class EdgeCaseTables:
    """Generate edge-case input tables, deterministically for a given seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def write(self, output_dir: Path) -> str:
        return write_tables(
            output_dir,
            establishments=self._with_copies(self._establishments()),
            census=self._census(),
            time_use=[self._respondent() for _ in range(1500)],
            household_members=[self._member() for _ in range(1200)],
            carer_survey=[self._carer() for _ in range(60)],
            scenarios=[self._scenario() for _ in range(60)],
            app_users=[self._user(index) for index in range(30)],
            care_services=[self._service() for _ in range(150)],
            care_requests=[self._request() for _ in range(60)],
            match_decisions=[self._decision() for _ in range(400)],
            work_hours=self._with_copies(
                [self._entry(entry_id) for entry_id in range(500)]
            ),
            follow_ups=self._with_copies(
                [self._follow_up(follow_up_id) for follow_up_id in range(1500)]
            ),
        )

    def _any(self, *choices):
        return self.random.choice(choices)

    def _text(self, *choices, dirty: float = 0.06) -> str | None:
        if self.random.random() < dirty:
            return self._any(*INVALID_NUMBERS)
        return self._any("{}", "{}", "{}", " {}", "{}  ").format(self._any(*choices))

    def _moment(self):
        return NEW_YEAR + timedelta(
            hours=12 * self.random.randrange(40), microseconds=self._any(-1, 0, 1)
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 2)
        )
        self.random.shuffle(rows)
        return rows

    def _establishments(self) -> list[dict]:
        rows = []
        for index in range(900):
            state, municipality = self._any(*STATE_CENTRES), self._any(
                *MUNICIPALITIES, "1", "14", "999"
            )
            lat, lon = (
                degrees + self.random.uniform(-0.05, 0.05)
                for degrees in STATE_CENTRES[state]
            )
            location = dict(
                cve_ent=state,
                cve_mun=municipality,
                cve_loc=self._text("0001", dirty=0.02),
                ageb=self._text(*TRACTS, "1O2a", "12", dirty=0.02),
                latitud=self._text(f"{lat:.4f}"),
                longitud=self._text(
                    self.random.randint(-180, 180)
                    if lat > 89
                    else f"{(lon + 180) % 360 - 180:.4f}"
                ),
            )
            codes = (
                (*SUPPORT_CODES, *TYPE_BY_CODE, "624413", "62441")
                if index < 200
                else ("461110",)
            )
            code = self._text(*codes)
            for edition in EDITIONS if index < 200 else EDITIONS[-1:]:
                code = self._text(*codes) if self.random.random() < 0.1 else code
                if self.random.random() < 0.8:
                    month = self._text(
                        "2010-07",
                        "2019-12",
                        "2019-13",
                        "2019-00",
                        "2019-1",
                        "2019 05",
                        "2019-05-01",
                    )
                    attributes = dict(
                        nom_estab=self._any(*NAMES, None),
                        per_ocu=self._text(*STAFF_BANDS.values()),
                    )
                    rows.append(
                        dict(
                            id=str(index),
                            edicion=edition,
                            codigo_act=code,
                            fecha_alta=month,
                            **attributes,
                            **location,
                        )
                    )
        return rows

    def _census(self) -> list[dict]:
        rows = []
        for state in (*STATE_CENTRES, "17"):
            if state != "02":
                rows.append(
                    self._area(state, "000", "0000", "0000", LEVEL_LABELS["state"])
                )
            for municipality in (*MUNICIPALITIES, "200"):
                if self.random.random() < 0.9:
                    rows.append(
                        self._area(
                            state,
                            municipality,
                            "0000",
                            "0000",
                            LEVEL_LABELS["municipality"],
                        )
                    )
                rows.append(
                    self._area(
                        state,
                        municipality,
                        "0001",
                        "0000",
                        "Total de la localidad urbana",
                    )
                )
                for tract in TRACTS[: self._any(0, 1, 5, 16, 16, 16)]:
                    rows.append(
                        self._area(
                            state, municipality, "0001", tract, LEVEL_LABELS["tract"]
                        )
                    )
                    rows.append(
                        {
                            **self._area(state, municipality, "0001", tract, "Barrio"),
                            "mza": "001",
                        }
                    )
        return rows

    def _area(
        self, state: str, municipality: str, locality: str, tract: str, label: str
    ) -> dict:
        invalid_rate = 0.002 if label == LEVEL_LABELS["state"] else 0.02
        measures = {
            name: self._text(0, 5, "07", 13, 20, "25.0", 40, dirty=invalid_rate)
            for name in CENSUS_MEASURES
        }
        measures |= {
            name: self._text(80, 400, 2000, dirty=invalid_rate)
            for name in ("tothog", "p_12ymas_f", "pobhog")
        }
        measures["p_15ymas_f"] = self._text(
            40, 120, 200, 400, 400, 420, 420, 440, dirty=invalid_rate
        )
        names = dict(
            nom_ent=self._any(*NAMES), nom_mun=self._any(*NAMES[:-1]), nom_loc=label
        )
        return dict(
            entidad=state,
            mun=municipality,
            loc=locality,
            ageb=tract,
            **names,
            **measures,
        )

    def _person(self) -> dict:
        return dict(
            llavehog=f"h{self._any(0, *[self.random.randrange(400)] * 60)}",
            cve_ent=self._any(*["09"] * 60, *["02"] * 20, *["31"] * 20, "32"),
            sexo=self._text(1, 2, 2, 2, 9, "02"),
            edad=self._text(
                0,
                5,
                5.5,
                6,
                11,
                12,
                14,
                15,
                17,
                17.5,
                24,
                25,
                29,
                30,
                44,
                50,
                59,
                60,
                120,
                121,
            ),
        )

    def _weight(self) -> str | None:
        return self._text(1, 1, 2, 2.5, 10, 10, 1000, 0, -3)

    def _respondent(self) -> dict:
        return dict(
            **self._person(),
            **{
                name: self._text(0, 0, -1, 0.25, 1.75, 7, 12.5, 40)
                for name in HOURS_COLUMNS
            },
            est_dis=str(min(self.random.randrange(60), self.random.randrange(60))),
            upm_dis=str(self.random.randrange(4)),
            tloc=self._text(1, 2, 4),
            cond_aee=self._text(1, 1, 1, 2, 3, 4, 5, 5, 5, 6, 9),
            niv=self._text(*(f"{level:02}" for level in range(12)), 99, 3),
            gra=self._text(0, 1, 3, 6),
            fac_per=self._weight(),
        )

    def _member(self) -> dict:
        return dict(
            **self._person(),
            paren=self._text(1, 2, 3),
            p3_6_6=self._text(1, 1, 2, 3, 4),
            fac_hog=self._weight(),
        )

    def _carer(self) -> dict:
        answers = {
            name: self._text(1, 2, 2, 9)
            for name in ("p6_42", *REASON_COLUMNS, "p6_47", "p6_48")
        }
        choices = dict(p5_6=self._text(*range(1, 10)), p6_46=self._text(*range(1, 7)))
        return dict(**self._person(), **answers, **choices, fac_cui=self._weight())

    def _scenario(self) -> dict:
        return dict(
            plan_id=self.random.randrange(25),
            probabilidad=self._any(None, 0.0, 0.2, 0.5, 0.5, 1.0),
            hogares_zona=self._any(0, 100, 8000, 16000, 2_000_000),
            adopcion=self._any(0.0, 0.01, 0.02, 0.1),
            horas_semana_familia=self._any(0.5, 6.0, 12.0, 60.0, 168.0),
            subsidio_hora=self._any(0.0, 14.5, 40.0, 200.0),
            meses_estado_estable=self._any(0, 6, 7, 12, 18, 60, 500),
            copago_hora=self._any(None, None, 0.0, 110.0),
            pago_cuidadora_hora=self._any(None, None, 0.0, 90.0),
            tasa_descuento_anual=self._any(None, 0.0, 0.15, 3.0),
        )

    def _zone(self) -> str | None:
        tract = f"09{self._any('001', '001', '002')}0001{self._any(*TRACTS[:4])}"
        return self._any(
            *[tract] * 8,
            None,
            "",
            " ",
            tract.lower(),
            f" {tract}",
            f"{tract}\n",
            tract[:7],
            "090",
            "9" * 13,
        )

    def _prices(self) -> list[int]:
        return sorted(
            self._any(0, 1, 63, 64, 90, 100, 100, 127, 128, 130, 100_000, 2**31 - 1)
            for _ in range(2)
        )

    def _slots(self) -> str | None:
        tokens = self.random.choices(
            (
                "Mañanas",
                "MAÑANA",
                "mananas",
                " tardes\t",
                "Fines de semanas",
                "s",
                "",
                "y",
            ),
            k=3,
        )
        return self._any(
            None,
            "",
            *(separator.join(tokens) for separator in (",", "; ", "/", " y ", "\ty\n")),
        )

    def _user(self, index: int) -> dict:
        return dict(
            email=f"user{index}@example.org",
            nombre=self._any(*NAMES),
            ageb=self._zone(),
        )

    def _some_user(self) -> int:
        return self._any(1, 2, self.random.randrange(35), self.random.randrange(35))

    def _listing(self) -> dict:
        return dict(
            tipo_cuidado=self._any("comidas", "comidas", "comidas", "traslados"),
            creado_en=self._moment(),
        )

    def _service(self) -> dict:
        low, high = self._prices()
        fields = dict(
            cuidadora_id=self._some_user(),
            tarifa_min=low,
            tarifa_max=high,
            disponibilidad=self._slots(),
        )
        return self._listing() | fields

    def _request(self) -> dict:
        low, high = self._prices()
        fields = dict(
            solicitante_id=self._some_user(),
            presupuesto_min=low,
            presupuesto_max=high,
            horario=self._slots(),
        )
        return (
            self._listing()
            | fields
            | dict(
                ageb=self._zone(),
                estado=self._any(*["abierta"] * 6, "Abierta", "cerrada"),
            )
        )

    def _decision(self) -> dict:
        return dict(
            solicitud_id=self._any(1, 2, self.random.randrange(65)),
            servicio_id=self.random.randrange(160),
            estado=self._any(
                None, "pendiente", "aceptada", "aceptada", "rechazada", "Aceptada"
            ),
            creado_en=self._moment(),
            respondida_en=self._any(None, self._moment(), self._moment()),
        )

    def _entry(self, entry_id: int) -> dict:
        return dict(
            id=entry_id,
            vinculacion_id=self._any(
                1, self.random.randrange(420), self.random.randrange(420)
            ),
            fecha=self._any(
                date(2026, 1, 31), date(2026, 6, 30), date(2026, 7, 1), date(2999, 1, 1)
            ),
            horas=self._any(1, 8, 24),
            confirmada_contratante=self._any(True, False),
            creado_en=self._moment(),
        )

    def _follow_up(self, follow_up_id: int) -> dict:
        return dict(
            id=follow_up_id,
            vinculacion_id=self._any(
                1, self.random.randrange(420), self.random.randrange(420)
            ),
            usuario_id=self._some_user(),
            tipo=self._any("todo_bien", "problema", "evaluacion", "evaluacion", "otro"),
            puntuacion=self._any(None, 0, 1, 3, 5, 6),
            creado_en=self._moment(),
        )
