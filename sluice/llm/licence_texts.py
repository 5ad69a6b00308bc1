"""Standard licence notices and names by family, and sentences that use the same words without licensing anything."""

NOTICES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the "
        "specific language governing permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the "
        "Software.",
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
        "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
        "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
        "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
        "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
        "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
        "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL "
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN "
        "AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ),
    "zlib": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you "
        "use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.",
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.",
        "This notice may not be removed or altered from any source distribution.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later "
        "version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "Licensed under the GPL v2 or later.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) "
        "any later version.",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "Licensed under the LGPL v3 or later.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
        "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Affero General Public License for more details.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "Licensed under the AGPL v3 or later.",
    ),
    "EPL": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which "
        "is available at https://www.eclipse.org/legal/epl-2.0/",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse "
        "Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
    "CC BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "Public domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released under CC0 1.0 Universal.",
    ),
    "All rights reserved": (
        "Copyright by the authors. All rights reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form without the prior written "
        "permission of the publisher.",
    ),
}

#: Titles, identifiers and abbreviations, each of which is a notice by itself and within ``SHORT_FORMS``.
SHORT_NAMES = {
    "Apache": ("Apache-2.0", "Apache 2", "Apache License", "Apache License 2.0", "Apache License, Version 2.0",
               "Apache Software License"),
    "MIT": ("MIT", "The MIT License", "Expat"),
    "BSD": ("BSD", "BSD-3-Clause", "BSD-2-Clause", "BSD 3-Clause License", "BSD 2-Clause License", "New BSD License",
            "Simplified BSD License", "0BSD"),
    "GPL": ("GPL", "GPLv2", "GPLv3", "GPLv2+", "GPLv3+", "GPL-2.0", "GPL-3.0", "GPL-2.0-only", "GPL-3.0-only", "GPL-2.0-or-later",
            "GPL-3.0-or-later", "GPL v2", "GPL v3", "GPL 2", "GPL 3", "GNU GPL", "GNU GPLv2", "GNU GPLv3", "GNU GPL v2", "GNU GPL v3",
            "GNU General Public License", "GNU General Public License v2.0", "GNU General Public License v3.0"),
    "MPL": ("MPL", "MPL-2.0", "MPL-1.1", "MPLv2", "Mozilla Public License", "Mozilla Public License 2.0",
            "Mozilla Public License Version 2.0"),
    "CC BY": ("CC BY", "CC-BY-4.0", "CC-BY-3.0", "Attribution 4.0 International", "Creative Commons Attribution",
              "Creative Commons Attribution 4.0 International"),
    "CC BY-SA": ("CC BY-SA", "CC-BY-SA-4.0", "CC-BY-SA-3.0", "Attribution-ShareAlike 4.0 International",
                 "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC BY-NC": ("CC BY-NC", "CC-BY-NC-4.0", "CC-BY-NC-3.0", "Attribution-NonCommercial 4.0 International",
                 "Creative Commons Attribution-NonCommercial", "Creative Commons Attribution-NonCommercial 4.0 International"),
    "LGPL": ("LGPL", "GNU LGPL", "GNU Lesser General Public License", "LGPLv2.1", "LGPLv2.1+", "LGPL-2.1", "LGPL-2.1-only",
             "LGPL-2.1-or-later", "LGPL v2.1", "GNU LGPLv2.1", "GNU Lesser General Public License v2.1", "LGPLv3", "LGPLv3+",
             "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "LGPL v3", "GNU LGPLv3",
             "GNU Lesser General Public License v3.0", "GNU Library General Public License"),
    "AGPL": ("AGPL", "GNU AGPL", "GNU Affero General Public License", "AGPLv3", "AGPLv3+", "AGPL-3.0", "AGPL-3.0-only",
             "AGPL-3.0-or-later", "AGPL v3", "GNU AGPLv3", "GNU Affero General Public License v3.0"),
    "ISC": ("ISC", "The ISC License"),
    "zlib": ("zlib", "Zlib License", "zlib/libpng"),
    "EPL": ("EPL", "EPL-1.0", "EPL-2.0", "EPLv2", "Eclipse Public License", "Eclipse Public License 2.0",
            "Eclipse Public License - v 1.0", "Eclipse Public License - v 2.0"),
    "CC BY-ND": ("CC BY-ND", "CC-BY-ND-4.0", "CC-BY-ND-3.0", "Attribution-NoDerivatives 4.0 International",
                 "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivatives 4.0 International"),
    "CC BY-NC-SA": ("CC BY-NC-SA", "CC-BY-NC-SA-4.0", "CC-BY-NC-SA-3.0",
                    "Attribution-NonCommercial-ShareAlike 4.0 International",
                    "Creative Commons Attribution-NonCommercial-ShareAlike",
                    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    "CC BY-NC-ND": ("CC BY-NC-ND", "CC-BY-NC-ND-4.0", "CC-BY-NC-ND-3.0",
                    "Attribution-NonCommercial-NoDerivatives 4.0 International",
                    "Creative Commons Attribution-NonCommercial-NoDerivatives",
                    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International"),
    "Public domain": ("CC0", "CC0-1.0", "CC0 1.0 Universal", "Unlicense", "The Unlicense", "Public domain"),
    "All rights reserved": ("All rights reserved",),
}

SHORT_FORMS = ("{}", "{} License", "License: {}", "License: {} License", "Licence: {}", "License {}", "Licensed under {}",
               "Licensed under the {}", "Licensed under a {} license", "Released under the {} license", "SPDX-License-Identifier: {}",
               "License-Expression: {}", "License :: OSI Approved :: {}")

OTHER_TEXTS = (
    "Drivers must renew their license every ten years at the local office.",
    "The city council granted permission to build a bridge over the river.",
    "The shop lost its license to sell fireworks after the inspection.",
    "He distributed copies of the newspaper without asking for money.",
    "The conditions in the mountains were harsh, and no warranties were offered for the trip.",
    "The program was broadcast under the title of its first version.",
    "Anyone who obtained a copy of the map could use it to find the source of the river.",
    "She studied law and published work on general public health.",
    "The software company released a new version of its game under pressure from the public.",
    "The Apache helicopter landed near the village, and the crew was released.",
    "Researchers at MIT released the results of their study under embargo.",
    "The foundation is free to publish a list of its authors in any form.",
    "The author agreed in writing to modify the following chapter.",
    "Attribution of the painting remains disputed among international experts.",
    "All passengers reserved their seats, and the rights to the film were sold.",
    "A hunting license is subject to the terms set by the province.",
    "The committee may obtain documents except where the law forbids it.",
    "The license plate was found without the car, including its documentation.",
)
