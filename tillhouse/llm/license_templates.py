"""Names and standard notice texts of common licenses.

Double braces mark the key phrases that a passage must contain to match the license.
"""

# License name -> label. Names must match word for word.
NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: Apache": "apache",
    "SPDX-License-Identifier: GPL": "gpl",
    "SPDX-License-Identifier: LGPL": "lgpl",
    "SPDX-License-Identifier: AGPL": "agpl",
    "SPDX-License-Identifier: MPL": "mpl",
    "SPDX-License-Identifier: BSD": "bsd",
    "CC BY 3.0": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC0 1.0": "cc0",
    "Creative Commons Attribution 4.0": "cc-by",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "All rights reserved": "all-rights-reserved",
}

# Label -> the license's standard grant text or file header.
NOTICES = {
    "mit": """
        {{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        {{without restriction}}, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions
    """,
    "apache": """
        Licensed under the {{Apache}} License, {{Version 2.0}} (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
    """,
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the {{GNU General Public}} License as published by the {{Free Software Foundation}}
    """,
    "lgpl": """
        This library is free software; you can redistribute it and/or modify it under the terms of
        the {{GNU Lesser General Public}} License as published by the {{Free Software Foundation}}
    """,
    "agpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the {{GNU Affero General Public}} License as published by the {{Free Software Foundation}}
    """,
    "mpl": """
        This Source Code Form is subject to the terms of the {{Mozilla Public}} License, v. 2.0. If
        a copy of the {{MPL}} was not distributed with this file, You can obtain one at
    """,
    "bsd": """
        {{Redistribution and use in source and binary forms}}, with or without modification, {{are
        permitted}} provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
        list of conditions and the following disclaimer in the documentation and/or other materials
        provided with the distribution.
    """,
    "isc": """
        {{Permission to use, copy, modify}}, and/or distribute this software for any purpose {{with
        or without fee is hereby granted}}, provided that the above copyright notice and this
        permission notice appear in all copies.
    """,
    "zlib": """
        {{Permission is granted to anyone}} to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely, subject to the
        following restrictions: The origin of this software {{must not be misrepresented}}
    """,
    "unlicense": """
        This is {{free and unencumbered software released into the public domain}}. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.
    """,
}
