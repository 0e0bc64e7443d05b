"""The two exports: their layouts, the cleaner specs and profile options.

Positions count the added row number as position 0, so a raw field at
position p of the line is position p + 1 of the indexed line.
"""

from __future__ import annotations

from dataclasses import dataclass

from civiclean.functions import codes
from civiclean.operators.clean import CleanSpec, OutputColumn

# Header of a housing-violation export file, in column order.
HOUSING_HEADER = (
    "ViolationID,BuildingID,RegistrationID,BoroID,Borough,HouseNumber,LowHouseNumber,HighHouseNumber,"
    "StreetName,StreetCode,Postcode,Apartment,Story,Block,Lot,Class,InspectionDate,ApprovedDate,"
    "OriginalCertifyByDate,OriginalCorrectByDate,NewCertifyByDate,NewCorrectByDate,CertifiedDate,"
    "OrderNumber,NOVID,NOVDescription,NOVIssuedDate,CurrentStatusID,CurrentStatus,CurrentStatusDate,"
    "NovType,ViolationStatus,RentImpairing,Latitude,Longitude,CommunityBoard,CouncilDistrict,"
    "CensusTract,BIN,BBL,NTA"
)

# Header of a shooting-incident export file, in column order.
SHOOTING_HEADER = (
    "INCIDENT_KEY,OCCUR_DATE,OCCUR_TIME,BORO,LOC_OF_OCCUR_DESC,PRECINCT,JURISDICTION_CODE,"
    "LOC_CLASSFCTN_DESC,LOCATION_DESC,STATISTICAL_MURDER_FLAG,PERP_AGE_GROUP,PERP_SEX,PERP_RACE,"
    "VIC_AGE_GROUP,VIC_SEX,VIC_RACE,X_COORD_CD,Y_COORD_CD,Latitude,Longitude,Lon_Lat"
)


@dataclass(frozen=True)
class Preset:
    name: str
    header: str
    quoted: bool            # split at commas outside quotes instead of every comma
    width: int              # indexed width: raw fields plus the row number
    date_pos: int           # indexed position of the date the profile ranges over
    date_min_fields: int    # fields needed (trailing empties dropped) to read the date
    lat_pos: int
    lon_pos: int
    coords_max_fields: int  # rows this short (trailing empties dropped) lack coordinates
    coords_tokens: tuple[str, ...]
    clean: CleanSpec

    @property
    def header_fields(self) -> list[str]:
        return self.header.split(",")

    @property
    def raw_width(self) -> int:
        return self.width - 1


HOUSING_CLEAN = CleanSpec(
    min_fields=42,
    columns=(
        OutputColumn("Borough", 5),
        OutputColumn("StreetName", 9),
        OutputColumn("Postcode", 11),
        OutputColumn("Class", 16, codes.housing_class),
        OutputColumn("InspectionDate", 17),
        OutputColumn("CurrentStatus", 29, codes.severity),
        OutputColumn("ViolationStatus", 32, codes.status_flag),
        OutputColumn("RentImpairing", 33, codes.status_flag),
        OutputColumn("Latitude", 34),
        OutputColumn("Longitude", 35),
    ),
    required=("Latitude", "Longitude"),
    point=("Latitude", "Longitude"),
)

SHOOTING_CLEAN = CleanSpec(
    min_fields=22,
    columns=(
        OutputColumn("OCCUR_DATE", 2),
        OutputColumn("BORO", 4),
        OutputColumn("STATISTICAL_MURDER_FLAG", 10, codes.murder_flag),
        OutputColumn("X_COORD_CD", 17),
        OutputColumn("Y_COORD_CD", 18),
        OutputColumn("Latitude", 19),
        OutputColumn("Longitude", 20),
        OutputColumn("Lon_Lat", 21),
    ),
    required=("Longitude", "Lon_Lat"),
)

HOUSING = Preset(
    name="housing", header=HOUSING_HEADER, quoted=False, width=42,
    date_pos=17, date_min_fields=18, lat_pos=34, lon_pos=35,
    coords_max_fields=36, coords_tokens=("(null)",), clean=HOUSING_CLEAN,
)

SHOOTING = Preset(
    name="shooting", header=SHOOTING_HEADER, quoted=True, width=22,
    date_pos=2, date_min_fields=3, lat_pos=19, lon_pos=20,
    coords_max_fields=21, coords_tokens=(), clean=SHOOTING_CLEAN,
)

CLEAN_HOUSING_COLUMNS = [c.name for c in HOUSING_CLEAN.columns] + ["POINT"]
CLEAN_SHOOTING_COLUMNS = [c.name for c in SHOOTING_CLEAN.columns]
