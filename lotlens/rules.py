"""Domain keywords, labels and thresholds. Where order matters, earlier entries take precedence.

Keywords are matched as substrings, so COURO (leather) matches OURO and ANEIS does not match ANEL.
This behavior is preserved because stored labels and historical reports depend on it.
"""

# Keyword flags mapped to their spellings, matched against uppercase text with accents preserved.
KEYWORDS = {
    "moeda": ("MOEDA",),
    "barra": ("BARRA",),
    "diamante": ("DIAMANTE",),
    "perola": ("PÉROLA", "PEROLA"),
    "massa": ("MASSA",),
    "enchimento": ("ENCHIMENTO",),
    "metal_nao_nobre": ("METAL NÃO NOBRE", "METAL NAO NOBRE"),
    "relogio": ("RELÓGIO", "RELOGIO"),
    "prata": ("PRATA",),
    "platina": ("PLATINA",),
    "ouro_baixo": ("OURO BAIXO", "OURO BRANCO BAIXO"),
}

# Lot kinds, each named after its keyword flag. A lot with none of these flags defaults to jewelry.
LOT_KINDS = ("moeda", "barra", "relogio")
DEFAULT_LOT_KIND = "joia"
BULLION_KINDS = ("moeda", "barra")

# Hallmarks that follow the word OURO, mapped to their fraction of fine gold.
FINENESS = {
    "999,9": 0.9999,
    "999": 0.999,
    "986": 0.986,
    "917": 0.917,
    "900": 0.900,
    "800": 0.800,
}

# Material, item type and gem labels mapped to their keywords, matched against uppercase text with accents stripped.
MATERIALS = {
    "metal nao nobre": ("METAL NAO NOBRE",),
    "ouro branco": ("OURO BRANCO",),
    "ouro rodinado": ("RODINADO",),
    "ouro baixo": ("OURO BAIXO",),
    "ouro amarelo": ("OURO AMARELO",),
    "ouro": ("OURO",),
    "prata": ("PRATA",),
    "platina": ("PLATINA",),
    "paladio": ("PALADIO",),
    "aco": ("ACO",),
    "cobre": ("COBRE",),
    "folheado": ("FOLHEADO",),
}
ITEM_TYPES = {
    "moeda": ("MOEDA",),
    "lingote": ("LINGOTE",),
    "anel": ("ANEL",),
    "brinco": ("BRINCO",),
    "colar": ("COLAR",),
    "corrente": ("CORRENTE",),
    "pulseira": ("PULSEIRA",),
    "pendente": ("PENDENTE", "PINGENTE"),
    "alianca": ("ALIANCA",),
    "relogio": ("RELOGIO",),
    "tornozeleira": ("TORNOZELEIRA",),
    "argola": ("ARGOLA",),
    "broche": ("BROCHE",),
    "medalha": ("MEDALHA",),
    "par": ("PAR ",),
}
ITEM_TYPES_PER_LOT = 3
GEMS = {
    "diamante": ("DIAMANTE", "BRILHANTE"),
    "perola": ("PEROLA",),
    "esmeralda": ("ESMERALDA",),
    "coral": ("CORAL",),
    "hematita": ("HEMATITA",),
    "pedra": ("PEDRA",),
}
DEFECT_WORDS = ("DEFEITO", "AMASSAD", "AVARI")

OTHER = "outro"
NO_GEMS, WITH_GEMS = "sem gemas", "com gemas"
NO_DEFECT = "sem defeito"
WITH_DEFECT = "com defeito"

# Purity labels mapped to their hallmarks, matched as whole words.
PURITIES = {
    "999 / 24k": ("999", "24K"),
    "995": ("995",),
    "990": ("990",),
    "986": ("986",),
    "916 / 22k": ("916", "22K"),
    "900": ("900",),
    "875 / 21k": ("875", "21K"),
    "850": ("850",),
    "800": ("800",),
    "750 / 18k": ("750", "18K"),
    "585 / 14k": ("585", "14K"),
    "416 / 10k": ("416", "10K"),
}
NO_GOLD = "sem ouro"
UNMARKED_GOLD = "ouro sem teor"
UNMARKED_LOW_GOLD = "ouro baixo sem teor"

# Bands mapped to their upper bounds: exclusive for price and weight bands, inclusive for premium bands.
PRICE_BANDS = {
    "R$0-500": 500,
    "R$500-1k": 1000,
    "R$1k-2k": 2000,
    "R$2k-5k": 5000,
    "R$5k-10k": 10_000,
    "R$10k-20k": 20_000,
    "R$20k+": None,
}
WEIGHT_BANDS = {
    "0-3g": 3,
    "3-5g": 5,
    "5-10g": 10,
    "10-20g": 20,
    "20-50g": 50,
    "50-100g": 100,
    "100g+": None,
}
PREMIUM_BANDS = {
    "00 <= 5%": 0.05,
    "01 <= 10%": 0.10,
    "02 <= 20%": 0.20,
    "03 <= 50%": 0.50,
    "04 <= 100%": 1.00,
    "05 > 100%": None,
}
NO_PRICE, NO_WEIGHT = "sem preco", "sem peso"

# Sale statuses of a historical lot.
SOLD = "vendido"
UNSOLD = "nao vendido"
NO_RESULT = "sem resultado coletado"

# The auction house's fee, as a fraction of the winning bid.
FEE_RATE = 0.06

# Label used in reports when the state is missing.
NO_STATE = "NA"
