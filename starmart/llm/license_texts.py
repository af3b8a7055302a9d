"""Phrases and templates used for license detection."""

# Maps each phrase to its label. A phrase matches wherever its words appear consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# (label, text) pairs for the standard names and notices of public licenses. At the default threshold, a template of
# up to four words needs every word to match, so names that differ by one word are kept that short.
TEMPLATES = (
    ("agpl", "GNU Affero General Public"),
    ("apache-2.0", "Apache License 2.0"),
    (
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    ),
    ("bsd", "under the BSD License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("epl", "Eclipse Public License"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "under the GNU GPL"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public"),
    ("mit", "the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
