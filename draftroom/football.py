"""Domain constants for the scouting data: column groups, position codes and labels."""

# The draft has seven rounds; models treat going undrafted as an eighth.
LAST_ROUND = 7
UNDRAFTED = 8

# Combine drill and measurement columns.
DRILLS = ("forty", "vertical", "broad", "bench", "threecone", "shuttle")
MEASUREMENTS = ("height", "weight", *DRILLS)

# Metrics on a college statistics page ("solo_tackes" is misspelled in the source data).
COLLEGE_METRICS = tuple("""
    adj_yards_per_attempt ast_tackles attempts comp_pct completions fum_forced fum_rec fum_tds
    fum_yds games int_rate int_td int_yards int_yards_avg ints kick_fgm kick_return_avg
    kick_return_td kick_return_yards kick_returns kick_xpm loss_tackles pass_def pass_ints pass_tds
    pass_yards punt_return_avg punt_return_td punt_return_yards punt_returns rec_avg rec_td
    rec_yards receptions rush_att rush_avg rush_td rush_yds sacks safety scrim_avg scrim_plays
    scrim_tds scrim_yds seasons solo_tackes tackles td_fr td_int td_kr td_pr td_rec td_rush td_tot
    total_pts twopm yards_per_attempt
    """.split())

# College metrics used as model features.
MODEL_METRICS = tuple("""
    games completions rush_att scrim_yds tackles loss_tackles ints pass_def fum_forced total_pts
    """.split())

# Per-player game statistics. Two can be shared between players, so they come in increments of 0.5.
GAME_MEASURES = tuple("""
    rush_att rush_yard rush_td pass_att pass_comp pass_yard pass_td pass_int pass_conv rec rec_yards
    rec_td misc_ret misc_ret_yard misc_ret_td field_goal_att field_goal_made off_xp_kick_att
    off_xp_kick_made off_2xp_att off_2xp_made def_2xp_att def_2xp_made punt punt_yard fumble_lost
    tackle_solo tackle_assist tackle_for_loss tackle_for_loss_yard sack sack_yard kick_punt_blocked
    """.split())
HALVED_MEASURES = ("tackle_for_loss", "sack")
YARD_MEASURES = ("rush_yard", "pass_yard", "rec_yards")

# Efficiency ratios of career totals, as (numerator, denominator).
CAREER_RATIOS = {
    "pass_comp_percentage": ("pass_comp", "pass_att"),
    "field_goal_percentage": ("field_goal_made", "field_goal_att"),
    "xp_percentage": ("off_xp_kick_made", "off_xp_kick_att"),
    "rushing_ypc": ("rush_yard", "rush_att"),
    "receiving_ypc": ("rec_yards", "rec"),
    "passing_ypc": ("pass_yard", "pass_comp"),
}

# The first and last season with published game data.
COVERED_YEARS = (2005, 2013)

# Roster classes, from freshman to senior.
CLASSES = ("FR", "SO", "JR", "SR")

# Age bins and the lower bounds of the second and third. Missing ages default to the typical bin.
AGE_BINS = ("under_22yo", "22-23yo", "over_23yo")
AGE_THRESHOLDS = (22, 24)
DEFAULT_AGE_BIN = "22-23yo"

# Position groups for the codes in draft and combine lists.
DRAFT_POSITION_GROUPS = {
    "QB": ("QB",),
    "RB": ("RB", "FB"),
    "WR": ("WR",),
    "TE": ("TE",),
    "OL": ("OT", "OG", "C", "OL", "T", "G"),
    "DL": ("DE", "DT", "DL", "NT"),
    "LB": ("LB", "ILB", "OLB"),
    "DB": ("CB", "DB", "FS", "S", "SS"),
    "ST": ("K", "P", "LS"),
}

# Canonical position codes and the draft list codes they replace.
POSITION_CORRECTIONS = {
    "ST": ("P", "K", "LS"),
    "OT": ("T",),
    "OG": ("G",),
    "FS": ("S",),
    "DT": ("NT",),
}

# Standard positions for the more granular roster codes.
STANDARD_POSITIONS = {
    "QB": ("QB",),
    "RB": ("RB", "HB", "TB", "SB"),
    "FB": ("FB",),
    "WR": ("WR", "SE", "FL"),
    "TE": ("TE",),
    "OL": ("OT", "OG", "C", "OL"),
    "DE": ("DE",),
    "DT": ("DT", "DL", "NG", "NT"),
    "ILB": ("ILB", "LB", "MLB"),
    "OLB": ("OLB", "SLB", "WLB"),
    "CB": ("CB", "DB"),
    "FS": ("FS", "ROV"),
    "SS": ("SS", "DS", "S"),
    "K": ("K", "PK"),
    "P": ("P",),
    "LS": ("LS", "SN"),
    "OTH": ("HOLD", "ATH"),
}

# Position groups for the standard positions. OTH has no group.
STANDARD_POSITION_GROUPS = {
    "QB": ("QB",),
    "RB": ("RB", "FB"),
    "WR": ("WR",),
    "TE": ("TE",),
    "OL": ("OL",),
    "DL": ("DE", "DT"),
    "LB": ("ILB", "OLB"),
    "DB": ("CB", "FS", "SS"),
    "ST": ("K", "P", "LS"),
}

# The side of the ball on which each position group plays.
SIDES_OF_BALL = {
    "offense": ("QB", "RB", "WR", "TE", "OL"),
    "defense": ("DL", "LB", "DB"),
    "special_teams": ("ST",),
}
