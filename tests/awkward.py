"""Edge-case source data: missing values, duplicates, ties, unusual strings and hot keys.

All names, addresses and malformed lines are synthetic test data.
"""

import math
import random

MISSING_TEXT_VALUES = (None, "", "NA")
MISSING_NUMERIC_VALUES = (None, math.nan)
EDGE_CASE_STRINGS = (
    " padded ",
    'Bo "Tank" Lee, Jr.',
    "back\\slash\\",
    "two\nlines",
    "Émile",
    "Émile",
    "007",
    "na",
    "#1",
)

DRAFT_LINES = (
    "Year,Name,Position,College,Round,Pick",
    "",
    " ",
    "2005,Al Bo,QB,North,1,3",
    '"2005","Cy ""Ace"" Do","WR","East, Lakeside","2","40"',
    ' 2006 , Ed Fu ,NA,"NA","", 007',
    ",,,,,",
    '2006,"two\nlines",RB,"""",3,70',
    "2006,Gil Ho,TE,South,1st,9",
    "2006,Gil Ho,TE,South,2.0,9",
    "2006,Gil Ho,TE,South,2,99999999999",
    "2006,Gil Ho,TE,South, ,9",
    "2006,Gil Ho,TE,South,2,9\n",
    "２００６,Gil Ho,TE,South,2,9",
    "2007,Ian Jo,LB,West,4",
    "2007,Ian Jo,LB,West,4,100,extra",
    '2007,Ian "J" Jo,LB,West,4,100',
    '2007,"Ian Jo" ,LB,West,4,100',
    '2007,"Ian Jo,LB,West,4,100',
    '2008,"' + 'long ""markup"", ' * 5000 + '",K,North,7,250',
)
