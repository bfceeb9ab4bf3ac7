"""Phrases and notice templates used for license detection."""

# License names mapped to labels. A match on consecutive words anywhere in the text identifies the license.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices and characteristic clauses of public licenses, mapped to labels.
TEMPLATES = {
    "GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is"
    " distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND": "apache",
    "SPDX-License-Identifier: Apache-2.0": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    " the following conditions are met": "bsd",
    "SPDX-License-Identifier: BSD Clause": "bsd",
    "Licensed under CC BY 4.0": "cc-by",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "Licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
    " Public License as published by the Free Software Foundation": "gpl",
    "SPDX-License-Identifier: GPL": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted": "isc",
    "GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files (the Software), to deal in the Software without restriction": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
